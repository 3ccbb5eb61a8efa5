"""The star schema and the denormalized view used for reporting."""
