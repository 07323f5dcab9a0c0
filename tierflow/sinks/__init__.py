"""Table storage: versioned overwrite and upsert, append-only logs and CSV export."""
