"""Readers and writers: stored tables, landed quote answers and published outputs."""
