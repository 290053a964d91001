"""Readers for input tables and writers for derived tables."""
