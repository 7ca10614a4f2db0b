"""Readers and writers for delimited files, the landing folder and stored tables."""
