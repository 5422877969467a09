"""Readers and writers for the tables, corpus files, logs and exports that the jobs use."""
