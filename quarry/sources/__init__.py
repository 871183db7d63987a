"""Declared schemas and readers/writers for the input and output tables."""
