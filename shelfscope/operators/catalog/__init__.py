"""Standardization of scraped catalogs: titles, attributes, product identities and shop collections."""
