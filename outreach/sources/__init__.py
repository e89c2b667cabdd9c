"""Readers and writers for raw tables and stored results."""
