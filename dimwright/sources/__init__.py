"""Readers and writers for catalog tables and path-based tables."""
