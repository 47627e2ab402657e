"""Measures the recall of an approximate nearest neighbor search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftline.llm.arrays import flatten_list_array
from weftline.llm.batches import Columns, map_batches
from weftline.llm.nn_descent import NeighborGraph
from weftline.operators.ranking import top_per_group

# Relative tolerance for treating scores as tied, since they are summed in different orders.
_SCORE_TOLERANCE = 1e-9


def measure_recall(
    graph: NeighborGraph, neighbor_lists: DataFrame, k: int, n_probes: int
) -> float:
    """Estimate recall@k from a sample of ``n_probes`` rows of ``neighbor_lists``.

    Rows are sampled by a hash of ``owner`` and scored against every node in a single scan. Only
    the sample is collected to the driver. Tied nodes are interchangeable. Returns 1.0 if there are
    no neighbors to find.
    """
    k = min(k, graph.n_nodes)
    top_k_lists = neighbor_lists.select(
        "owner", "vector", F.slice("scores", 1, k).alias("scores")
    )
    probes = top_k_lists.orderBy(F.xxhash64("owner")).limit(n_probes).toArrow()
    if not k or not len(probes):
        return 1.0
    scores, probe_indices = flatten_list_array(probes["scores"])
    thresholds = _kth_largest_scores(
        graph, graph.blocks.matrix(probes["vector"]).astype(np.float64), k
    )[probe_indices]
    scores = np.nan_to_num(scores)
    hits = (scores >= thresholds) | np.isclose(
        scores, thresholds, rtol=_SCORE_TOLERANCE, atol=0
    )
    return int(hits.sum()) / (k * len(probes))


def _kth_largest_scores(graph: NeighborGraph, probes: np.ndarray, k: int) -> np.ndarray:
    """Return each probe's ``k``-th largest inner product with the graph's nodes."""
    blocks = graph.blocks

    def select_batch_top_k(batch: pa.RecordBatch) -> Iterator[Columns]:
        scores = np.nan_to_num(probes @ blocks.matrix(batch["vector"]).T, copy=False)
        n_top = min(k, len(batch))
        scores.partition(-n_top, axis=1)
        yield {
            "probe": np.arange(len(probes)).repeat(n_top),
            "score": scores[:, -n_top:].ravel(),
        }

    scores = map_batches(
        graph.nodes.select("vector"), select_batch_top_k, "probe long, score double"
    )
    top_k = top_per_group(scores, ["probe"], [F.desc("score")], k)
    return np.asarray(
        top_k.where(F.col("place") == k).toArrow().sort_by("probe")["score"]
    )
