"""Queries over the road network, its depots, change feed and route requests."""
