"""Set-similarity joins.

Two input schemas are supported. ``sets`` has one ``(id, elements)`` row per record, with unique ids
and arrays of distinct, non-null elements. ``memberships`` has one ``(id, element)`` row per element,
and suits sets that may be too large for a single row.

The operators are in ``joins``, ``summaries`` and ``stages``. A join encodes its sets as tokens
(``encoding``), groups exact duplicates (``copies``), and finds similar groups (``matching``) using
one of the ``measures``. Sets too large for an array are handled by ``counting`` instead.
"""
