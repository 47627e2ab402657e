"""Topic modeling by non-negative matrix factorization (NMF) of a corpus's TF-IDF matrix.

Each document and term has one loading per topic. The loadings are fitted by alternating least
squares, with negative values clipped to 0 (Berry et al., 2007). Both factors stay distributed, so
every document and the full vocabulary are used; only a topics-by-topics matrix is collected.

Many terms are *private*: they occur in a single document. The loadings of a document's private
terms are all multiples of one vector, so they are collapsed into one representative term whose
weight is the L2 norm of their weights. This gives an equivalent fit, and each term's loadings are
recovered afterwards by scaling those of the representative.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftline.operators.graph.layout import Graph, TransitionTable
from weftline.operators.ranking import top_per_group
from weftline.operators.skew import HotKeys
from weftline.operators.text import compute_term_weights
from weftline.sources.scratch import MaterializedTable, materialize

# Lower bound on IDF, so a term that occurs in every document still has a nonzero weight.
MIN_IDF = 0.001

# Clipping loadings to 0 can make an iteration worse, so stop only after this many consecutive
# iterations without improvement.
EARLY_STOPPING_PATIENCE = 2


def extract_topics(
    lines: DataFrame,
    document_col: str,
    n_topics: int,
    n_terms: int = 10,
    tolerance: float = 0.003,
) -> DataFrame:
    """Return the highest-weighted terms of each topic as ``(topic, place, term, weight)``.

    ``document_col`` names an integer id column. A topic's weights over all terms have unit L2 norm.
    A corpus with too little variety yields fewer topics or terms than requested. Fitting stops when
    the relative improvement in the explained sum of squares no longer exceeds ``tolerance``.
    """
    if n_topics < 1 or not tolerance > 0:
        raise ValueError("n_topics and tolerance must be positive")
    term_stats, vocabulary = compute_term_weights(lines, document_col)
    matrix = _DocumentTermMatrix(term_stats, document_col)
    graph = Graph(matrix.unit_vectors())
    with graph.walk(two_way=True, summing=True) as transitions:
        nmf = _Factorization(transitions, n_topics)
        initial_loadings = nmf.random_loadings(
            graph.nodes.where(F.col("out_degree") > 0)
        )
        loadings = nmf.converge(initial_loadings, tolerance)

    norms = np.sqrt(nmf.gram(loadings).diagonal()).tolist()
    weights = (
        matrix.for_each_term(loadings.frame, vocabulary)
        .select(
            "term",
            "part",
            F.posexplode(F.array(*nmf.columns)).alias("topic", "loading"),
        )
        .where(F.col("loading") > 0)
        .withColumn(
            "weight", F.col("part") * F.col("loading") / F.get(F.lit(norms), "topic")
        )
    )
    top_terms = top_per_group(weights, ["topic"], [F.desc("weight"), "term"], n_terms)
    return top_terms.select("topic", "place", "term", "weight")


class _DocumentTermMatrix:
    """The sparse TF-IDF matrix over all terms, regardless of their document frequency."""

    def __init__(self, term_stats: DataFrame, document_col: str):
        tf_idf = (1 + F.ln("n_uses")) * F.greatest("rarity", F.lit(MIN_IDF))
        entries = term_stats.select(
            document_col, "term_id", tf_idf, F.col("n_holders") == 1
        )
        self._cells = materialize(entries.toDF("src", "dst", "weight", "private")).frame
        squared_weight = F.col("weight") ** 2
        is_private = F.col("private")
        document_stats = materialize(
            self._cells.groupBy("src").agg(
                F.sqrt(F.sum(squared_weight)).alias("length"),
                F.sqrt(F.sum(F.when(is_private, squared_weight))).alias(
                    "private_length"
                ),
                F.min(F.when(is_private, F.col("dst"))).alias("stand_in"),
                F.count("*").alias("n_terms"),
            ),
            largest=F.max("n_terms"),
        )
        self._documents = document_stats.frame
        self._giants = HotKeys.from_counts(document_stats, "src", "n_terms")

    def unit_vectors(self) -> DataFrame:
        """Return document-to-term edges, L2-normalized so that long documents do not dominate."""
        is_private = F.col("private")
        weight = F.when(is_private, F.col("private_length")).otherwise(F.col("weight"))
        return (
            self._giants.join(self._cells, self._documents, "src", by=["dst"])
            .where(~is_private | (F.col("dst") == F.col("stand_in")))
            .select("src", "dst", (weight / F.col("length")).alias("weight"))
        )

    def for_each_term(self, loadings: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Return each ``term`` with its fitted loadings and their scale factor, ``part``."""
        loading_cols = loadings.drop("node").columns
        by_document = self._documents.join(loadings, F.col("stand_in") == F.col("node"))
        private = self._giants.join(
            self._cells.where("private"), by_document, "src", by=["dst"]
        )
        private = private.select(
            "dst", F.col("weight") / F.col("private_length"), *loading_cols
        )
        shared = loadings.join(
            self._documents, F.col("stand_in") == F.col("node"), "left_anti"
        )
        terms = shared.select("node", F.lit(1.0), *loading_cols).union(private)
        return terms.toDF("term_id", "part", *loading_cols).join(vocabulary, "term_id")


class _Factorization:
    """Alternating least squares solver for NMF.

    Loadings are ``(node, backward, *columns)`` rows; ``backward`` is true for terms.
    """

    def __init__(self, transitions: TransitionTable, n_topics: int):
        self._walk = transitions
        self.columns = [f"topic{index}" for index in range(n_topics)]
        self._sums = [
            F.sum(F.col("weight") * F.col(name)).alias(name) for name in self.columns
        ]
        self._products = {
            first + second: F.expr(f"sum({first} * {second})")
            for first, second in combinations_with_replacement(sorted(self.columns), 2)
        }

    def random_loadings(self, documents: DataFrame) -> MaterializedTable:
        """Return deterministic initial loadings that bias each document towards a few topics."""
        samples = {
            name: F.abs(F.hash("node", F.lit(name)) / 2**31) ** 3
            for name in self.columns
        }
        loadings = documents.select("node", F.lit(False).alias("backward")).withColumns(
            samples
        )
        return self._stored(loadings)

    def _stored(self, loadings: DataFrame, **metrics: Column) -> MaterializedTable:
        """Materialize ``loadings`` and add the dot products of its columns to the metrics.

        Observed metrics are interpreted row by row, so the many products run as a separate job.
        """
        table = materialize(loadings, **metrics)
        products = table.frame.agg(*self._products.values()).first()
        return replace(
            table, metrics=dict(zip(self._products, products), **table.metrics)
        )

    def gram(self, loadings: MaterializedTable) -> np.ndarray:
        """Return the Gram matrix: the dot products of all pairs of loading columns."""
        products, names = loadings.metrics, self.columns
        return np.array(
            [[products[min(a, b) + max(a, b)] or 0.0 for b in names] for a in names]
        )

    def converge(
        self, doc_loadings: MaterializedTable, tolerance: float
    ) -> MaterializedTable:
        """Iterate from ``doc_loadings`` and return the term loadings of the best fit found."""
        best_loadings = None
        best_explained = 0.0
        n_stalled = 0
        while n_stalled < EARLY_STOPPING_PATIENCE:
            term_loadings = self.other_side(doc_loadings)
            sq_norm = (self.gram(doc_loadings) * self.gram(term_loadings)).sum()
            explained = (
                term_loadings.metrics["agreement"] ** 2 / sq_norm if sq_norm else 0.0
            )
            n_stalled = (
                0 if explained > best_explained * (1 + tolerance) else n_stalled + 1
            )
            doc_loadings.discard()
            if n_stalled < EARLY_STOPPING_PATIENCE:
                doc_loadings = self.other_side(term_loadings)
            if explained >= best_explained:
                best_loadings, term_loadings, best_explained = (
                    term_loadings,
                    best_loadings,
                    explained,
                )
            if term_loadings:
                term_loadings.discard()
        return best_loadings

    def other_side(self, loadings: MaterializedTable) -> MaterializedTable:
        """Solve for the term loadings given the document loadings, or vice versa.

        The ``agreement`` metric is the inner product of the matrix with its reconstruction from the
        two factors.
        """
        gram_inverse = np.linalg.pinv(self.gram(loadings), rcond=1e-10).tolist()
        loading_exprs = [
            f"greatest(0D, {self._weighted_sum(row)}) AS {name}"
            for name, row in zip(self.columns, gram_inverse, strict=True)
        ]
        products = (
            f"sums[{index}] * {name}" for index, name in enumerate(self.columns)
        )
        sums_expr = f"array({', '.join(self.columns)}) AS sums"
        return self._stored(
            self._walk.follow(loadings.frame)
            .where(~F.col("stay"))
            .groupBy("dst", "backward")
            .agg(*self._sums)
            .selectExpr(
                "dst AS node", "NOT backward AS backward", sums_expr, *loading_exprs
            )
            .select(
                "node",
                "backward",
                *self.columns,
                F.expr(" + ".join(products)).alias("share"),
            ),
            agreement=F.sum("share"),
        )

    def _weighted_sum(self, coefficients: list[float]) -> str:
        pairs = zip(coefficients, self.columns, strict=True)
        return " + ".join(f"{coefficient}D * {name}" for coefficient, name in pairs)
