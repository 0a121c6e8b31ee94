"""Marts kept current from a stream of posting files."""
