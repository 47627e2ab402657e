"""Surrogate ids ordered by a small integer tier, assigned without a global sort or row numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TIER = 127
_SERIAL_BITS = 56


def tiered_id(grade: Column) -> Column:
    """Return a unique id per row, ordered by the tier in ``grade`` (0 to ``MAX_TIER``).

    The tier occupies the top byte and ``monotonically_increasing_id`` the rest, which allows for
    eight million partitions. The ids are nondeterministic, so materialize the rows before use.
    """
    return (
        F.shiftleft(grade.cast("long"), _SERIAL_BITS) + F.monotonically_increasing_id()
    )


def graded_hash(grade: Column, value: Column) -> Column:
    """Like ``tiered_id``, but with a 56-bit hash of ``value`` in the low bits."""
    digest = F.shiftrightunsigned(F.xxhash64(value), 64 - _SERIAL_BITS)
    return F.shiftleft(grade.cast("long"), _SERIAL_BITS) + digest


def get_id_tier(identifier: Column) -> Column:
    """Extract the tier from a ``tiered_id``."""
    return F.shiftright(identifier, _SERIAL_BITS)


def count_to_tier(count: Column | str) -> Column:
    """Map a positive count to a tier on a log scale, with three tiers per doubling."""
    return F.least(F.floor(3 * F.log2(count)), F.lit(MAX_TIER))
