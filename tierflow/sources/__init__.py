"""Readers: raw feed snapshots, landed files and SQL over files."""
