"""Queries over sets, their change feed, reported pairs and order baskets."""
