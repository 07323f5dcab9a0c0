"""Column-level functions: time parsing, code decoding, JSON paths and nested data."""
