"""Column expressions for sets stored as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_set(elements: Column | str) -> Column:
    """Deduplicate a string array and drop null and empty strings. A null array becomes empty."""
    non_empty = F.filter(elements, lambda element: element != "")
    return F.coalesce(F.array_distinct(non_empty), F.array().cast("array<string>"))


def bit_signature(elements: Column | str) -> Column:
    """Return a 64-bit bitmap signature of a set, in which each element's hash sets one bit."""
    return F.aggregate(
        elements,
        F.lit(0).cast("long"),
        lambda acc, element: acc.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(element).bitwiseAND(63)
            )
        ),
    )


def difference_lower_bound(left_signature: Column, right_signature: Column) -> Column:
    """Return a lower bound on the number of elements in the left set but not in the right."""
    return F.bit_count(left_signature.bitwiseAND(F.bitwise_not(right_signature)))


def prevent_filter_pushdown(value: Column) -> Column:
    """Block predicate pushdown through an expensive column, such as an array intersection.

    Spark would otherwise push the filter down and re-evaluate the expression for each reference to
    the column. It cannot push a filter through a generator, so this uses a single-row ``explode``.
    """
    return F.explode(F.array(value))
