"""Readers and writers for input tables, transcript directories, event CSVs and job outputs."""
