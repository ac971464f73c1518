"""Readers for the raw line tables and the lookup tables."""
