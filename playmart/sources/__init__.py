"""Readers and writers for source and export data formats."""
