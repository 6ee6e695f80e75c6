"""Structured Streaming jobs that keep results current while lines land."""
