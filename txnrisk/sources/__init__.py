"""Readers and writers for landed files, input tables, the data lake and CSV exports."""
