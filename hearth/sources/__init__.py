"""Readers and writers of the lake: raw landing tables and files, silver and gold tables."""
