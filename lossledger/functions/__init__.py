"""Column expressions for report text and file names."""
