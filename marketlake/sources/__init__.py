"""Readers and writers for the landing tables, the lake and the underlying file system."""
