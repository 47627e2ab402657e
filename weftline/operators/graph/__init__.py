"""Graph operators.

``edges`` have 64-bit integer ``src`` and ``dst`` columns, plus a double ``weight`` if weighted.

Iterative operators are built on ``layout``, which partitions a graph across the cluster once, and
``search``, which propagates labels over it. ``costs`` and ``predecessors`` define the labels for
shortest paths, and ``trees`` operates on the forests that searches produce.
"""
