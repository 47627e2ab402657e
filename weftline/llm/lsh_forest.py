"""Shingling, MinHash signatures and LSH Forest indexing (Bawa, Condie and Ganesan, 2005).

A signature gives each shingle set one *path* of min-hashes per tree, and sorting the paths puts
them in prefix-trie order. Two sets with Jaccard similarity s share a prefix of d labels with
probability ``s ** d``. Each set starts with its full path and shortens the prefix until the forest
reaches the target recall; the sets under the resulting trie node are its candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import sizes_to_offsets, find_runs, mix64
from weftline.llm.batches import Columns, map_batches
from weftline.llm.words import Words

_LABEL_BYTES = 4


def shingle_sets(texts: Sequence[bytes], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-gram hashes, concatenated, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``n_words`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = Words([text.lower() for text in texts])
    is_complete = words.room >= np.minimum(words.counts, n_words)[words.owners]
    shingles = words.windows(n_words)[is_complete]
    text_indices = words.owners[is_complete]
    starts, sizes = find_runs(text_indices)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        shingles[start : start + size].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[starts] = True
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(texts)
    )


@dataclass(frozen=True)
class LshForest:
    """Parameters of an LSH forest that finds pairs with a similarity of at least ``threshold``.

    The longest prefix is repeatedly shortened by one label until a pair exactly at the threshold
    is found with probability ``target_recall``, regardless of how large the nodes become.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_trees: int = 28
    max_depth: int = 8
    target_recall: float = 0.999_99

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if min(self.shingle_words, self.max_depth) < 1:
            raise ValueError("shingle_words and max_depth must be at least 1")
        if self.recall_at([1] * self.n_trees) < self.target_recall:
            raise ValueError(
                f"{self.n_trees} trees cannot reach a recall of {self.target_recall}"
            )

    def recall_at(self, depths: Sequence[int]) -> float:
        """Return the probability that a pair at the threshold collides in at least one tree."""
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    @property
    def depths(self) -> list[int]:
        """The prefix length in each tree at which ``target_recall`` is reached."""
        depths = [self.max_depth] * self.n_trees
        while self.recall_at(depths) < self.target_recall:
            depths[depths.index(max(depths))] -= 1
        return depths

    @property
    def path_length(self) -> int:
        """The maximum prefix length across trees. Deeper labels would never be used."""
        return max(self.depths)

    def sketch(self, texts: Sequence[bytes]) -> Columns:
        """Compute each text's shingle ``set`` hash (null if empty) and MinHash ``signature``."""
        shingles, sizes = shingle_sets(texts, self.shingle_words)
        non_empty = sizes > 0
        starts = sizes_to_offsets(sizes)[:-1][non_empty]
        values = (shingles >> 32).astype(np.uint32)
        factors = (
            mix64(np.arange(1, self.n_trees * self.path_length + 1)).astype(np.uint32)
            | 1
        )

        set_hashes = np.zeros(len(texts), dtype=np.int64)
        set_hashes[non_empty] = np.add.reduceat(shingles, starts).view(np.int64)
        signatures = np.zeros((len(texts), len(factors)), dtype="<u4")
        min_hashes = [
            np.minimum.reduceat(values * factor, starts) for factor in factors
        ]
        signatures[non_empty] = np.column_stack(min_hashes)
        return {
            "set": pa.array(set_hashes, mask=~non_empty),
            "signature": [row.tobytes() for row in signatures],
        }

    def nodes(self, sets: DataFrame) -> DataFrame:
        """Map distinct ``(set, signature)`` rows to their trie nodes, returning ``(node, set)``.

        Nodes known to contain only one set are dropped. The sort is range-partitioned with ``set``
        as its last key, so a skewed node is spread across many tasks.
        """
        n_bytes = _LABEL_BYTES * self.path_length
        path = F.substring("signature", F.col("tree") * n_bytes + 1, n_bytes).alias(
            "path"
        )
        paths = sets.withColumn("tree", F.explode(F.lit(list(range(self.n_trees)))))
        return map_batches(
            paths.select(path, "tree", "set").orderBy("tree", "path", "set"),
            self._shorten_prefixes,
            "node long, set long",
        )

    def _shorten_prefixes(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Hash each path's prefix to a node ID and drop singleton nodes.

        The first and last rows are always kept, since their nodes may span a batch boundary.
        """
        labels = np.frombuffer(b"".join(np.asarray(batch["path"])), "<u4").reshape(
            len(batch), -1
        )
        trees = np.asarray(batch["tree"])
        nodes = mix64(trees)
        depths = np.array(self.depths)[trees]
        for depth, column in enumerate(labels.T):
            nodes = np.where(depth < depths, mix64(nodes + column), nodes)
        is_shared = (nodes == np.roll(nodes, 1)) | (nodes == np.roll(nodes, -1))
        is_shared[[0, -1]] = True
        yield {
            "node": nodes[is_shared].view(np.int64),
            "set": batch["set"].filter(is_shared),
        }
