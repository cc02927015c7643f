"""Readers and writers for tables and files on any Hadoop-compatible file system."""
