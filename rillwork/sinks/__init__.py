"""Output sinks: versioned tables, CSV tables, message topics and console output."""
