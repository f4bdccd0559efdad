"""Column-level functions: exact amounts, address checksums, error rules."""
