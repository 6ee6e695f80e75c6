"""Readers and parsers for the landed line tables."""
