"""Readers and writers: stored tables, topic records, feed captures and sinks."""
