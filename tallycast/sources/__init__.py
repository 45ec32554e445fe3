"""Readers and parsers for the raw inputs, and the store that the jobs write to."""
