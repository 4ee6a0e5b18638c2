"""Storage I/O: input tables, CSV files, stored tables and scratch space."""
