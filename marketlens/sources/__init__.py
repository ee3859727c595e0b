"""Readers and writers: fixed-schema tables, topic records, files and sinks."""
