"""Readers and writers for typed tables, delimited text files, CSV exports and versioned tables."""
