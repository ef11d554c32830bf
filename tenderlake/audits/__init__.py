"""Data quality reports on raw files and staged values, for review before any filtering or type casting."""
