"""Similarity measures, defined in terms of two sets' sizes and their overlap.

Every join filter applies the final acceptance predicate to an upper bound on the overlap. Prefix
lengths are never derived by multiplying by the threshold, so floating-point error cannot drop a
pair that is exactly at the threshold.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SimilarityMeasure(ABC):
    """Accepts pairs that score at least ``threshold`` and overlap by at least ``min_overlap``."""

    threshold: float
    min_overlap: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"the threshold must be between 0 and 1, not {self.threshold}"
            )
        if self.min_overlap < 1:
            raise ValueError(f"min_overlap must be at least 1, not {self.min_overlap}")

    @staticmethod
    @abstractmethod
    def score(overlap: Column, size1: Column, size2: Column) -> Column:
        """Return the similarity, which must be increasing in overlap and non-increasing in each size."""

    @property
    @abstractmethod
    def size_ratio(self) -> float:
        """The minimum ratio of the smaller set's size to the larger set's in a matching pair."""

    def accepts(self, overlap: Column, size1: Column, size2: Column) -> Column:
        return (overlap >= self.min_overlap) & (
            self.score(overlap, size1, size2) >= self.threshold
        )

    def could_match_any(self, max_overlap: Column, size: Column) -> Column:
        """Return whether a set of ``size`` can match any set with an overlap of at most ``max_overlap``."""
        return self.accepts(max_overlap, max_overlap, size)

    def could_match_larger(self, max_overlap: Column, size: Column) -> Column:
        """Like ``could_match_any``, but stricter: the other set must be at least as large."""
        return self.accepts(max_overlap, size, size)


class Jaccard(SimilarityMeasure):
    """Jaccard similarity: the overlap divided by the size of the union."""

    @staticmethod
    def score(overlap: Column, size1: Column, size2: Column) -> Column:
        return F.try_divide(overlap, size1 + size2 - overlap)

    @property
    def size_ratio(self) -> float:
        return self.threshold


class Containment(SimilarityMeasure):
    """Overlap coefficient: the overlap divided by the size of the smaller set."""

    @staticmethod
    def score(overlap: Column, size1: Column, size2: Column) -> Column:
        return F.try_divide(overlap, F.least(size1, size2))

    @property
    def size_ratio(self) -> float:
        return 0.0
