"""Writers for the output tables and CSV exports."""
