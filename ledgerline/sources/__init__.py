"""Readers for the detail tables and the raw extract files."""
