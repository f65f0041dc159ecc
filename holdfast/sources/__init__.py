"""Readers and writers. Paths can be on any Hadoop-compatible file system."""
