"""Ingest each source into dated landing files, then load those into its raw table."""
