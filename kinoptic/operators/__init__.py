"""Reusable DataFrame transformations, parameterised by key columns and sizes."""
