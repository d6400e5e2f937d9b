"""Readers for tables and files, and writers for results."""
