"""Materialized results that are maintained incrementally from batch loads and change feeds.

Each class persists all its state in the given directory, so a later run resumes where the last one
ended. Loads and feeds are idempotent and can be safely retried after a failure.
"""

# Ordering columns of a change feed. The row with the greatest values is the latest for its key.
CHANGE_ORDER = ("changed_at", "change_id")
