"""Readers and writers: input tables, CSV files, the document archive and stored tables."""
