"""Readers and writers: stored tables, raw files, databases and sinks."""
