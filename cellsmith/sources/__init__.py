"""Readers and writers for the corpus tables and files."""
