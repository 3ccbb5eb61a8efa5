"""Brute-force Python reference implementations of queries that SQL cannot express, using standard library parsers."""
