"""Readers and writers for files, raw CSV lines, JSON documents and stored tables."""
