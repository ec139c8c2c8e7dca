"""Readers and writers: input tables, the lap topic, the lap store and job outputs."""
