"""Reading the report tables and the raw CSV exports."""
