"""Retail price intelligence on Spark: builds a tested star schema and reports from saved pages and feeds."""
