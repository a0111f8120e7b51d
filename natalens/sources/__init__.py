"""Readers and writers for raw tables, delimited files, JSON result sets and stored tables."""
