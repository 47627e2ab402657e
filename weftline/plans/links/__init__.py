"""Queries over ``link_lines`` and ``link_edges``."""
