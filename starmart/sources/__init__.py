"""Readers, writers and storage of tables."""
