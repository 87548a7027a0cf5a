"""Readers and writers: landed tables, bronze files, silver and gold tables."""
