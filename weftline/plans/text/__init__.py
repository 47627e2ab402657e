"""Queries over ``corpus_lines``."""
