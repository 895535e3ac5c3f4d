"""Readers and writers for site tables, text files, published outputs and persisted state."""
