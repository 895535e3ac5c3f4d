"""Batch jobs that read input directories or tables and persist their outputs."""
