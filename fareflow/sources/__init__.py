"""Readers and writers. Every reader declares its schema; writers are plain DataFrameWriters."""
