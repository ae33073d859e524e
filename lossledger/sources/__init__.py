"""Input sources: the landed tables and raw CSV snapshot files."""
