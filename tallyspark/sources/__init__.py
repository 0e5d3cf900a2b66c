"""Readers and writers: lake tables, relational databases and CSV exports."""
