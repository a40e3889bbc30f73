"""Readers for tables and raw files, and crash-safe writers."""
