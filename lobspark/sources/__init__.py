"""Readers for snapshot tables and raw feed files."""
