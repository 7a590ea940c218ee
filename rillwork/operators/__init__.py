"""DataFrame-to-DataFrame operators, parameterized by key, ordering and value columns."""
