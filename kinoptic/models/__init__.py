"""Saved networks, and the Spark jobs that score, train and tune models."""
