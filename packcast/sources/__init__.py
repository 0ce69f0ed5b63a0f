"""Readers and writers for input tables, delivered files and job-managed tables."""
