"""Readers and writers: stored tables, text files, streams and sinks."""
