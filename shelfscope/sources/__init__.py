"""Readers and writers for input tables, seller files, the listing topic, persisted tables and exports."""
