"""Readers and writers for CSV files, message topics and tables."""
