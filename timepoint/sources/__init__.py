"""Readers and writers. Paths can be on any file system that Spark supports."""
