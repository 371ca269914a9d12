"""Readers and writers for the feed source formats: landing tables, JSON pages and CSV."""
