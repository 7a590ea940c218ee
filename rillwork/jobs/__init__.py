"""End-to-end jobs. Each takes input and output locations and returns the data it produced."""
