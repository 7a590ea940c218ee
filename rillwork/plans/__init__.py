"""Execution planning utilities: hot-key slicing, skew-resistant joins and lineage truncation."""
