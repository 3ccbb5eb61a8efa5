"""Data quality checks for collected rows, staging and the marts."""
