"""Operations on forests of any depth, using pointer doubling (Wyllie, 1979).

A ``forest`` has one row per ``node`` with its ``parent``, which is null for a root, and any other
columns. Each row holds an ancestor pointer, ``above``, initialized to its parent. A jump replaces
it with that ancestor's pointer, which doubles the distance it spans, so the number of jobs is
logarithmic in the depth. Many rows soon point to the same few ancestors, which are split like any
other hot key.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftline.operators.ranking import running_total
from weftline.operators.skew import HotKeys, skew_join
from weftline.settings import HOT_KEY_THRESHOLD, ITERATIONS_PER_JOB
from weftline.sources.scratch import MaterializedTable, materialize

# An associative function that merges the values of two adjacent path segments. The segment closer
# to the root is the first argument.
Combine = Callable[[Column, Column], Column]


def topmost(upper: Column, _: Column) -> Column:
    """Return the ancestor's value. As a ``Combine``, this propagates a root's value to its tree."""
    return upper


def fold_paths(forest: DataFrame, **combine: Combine) -> DataFrame:
    """Replace each named column with its aggregate over the path from the root to the node.

    A node whose parent has no row is treated as a root. Nodes whose ancestors form a cycle get
    nulls.
    """
    table = _stored(forest.withColumn("above", F.col("parent")))
    n_unresolved = None
    while table.metrics["n_open"] not in (0, n_unresolved):
        n_unresolved = table.metrics["n_open"]
        table = _stored(
            _jumped(table, table.frame, table.frame, combine), replacing=table
        )
    resolved_cols = {
        name: F.when(F.col("above").isNull(), F.col(name)) for name in combine
    }
    return table.frame.withColumns(resolved_cols).drop("above")


def fold_subtrees(
    forest: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Replace each named column with its ``F.sum``, ``F.min`` or ``F.max`` over the node's subtree.

    Each row aggregates the descendants within the current pointer distance, and sends that partial
    aggregate to every ancestor that it jumps over.
    """
    table = _stored(forest.withColumn("above", F.col("parent")))
    node = F.col("node")
    ancestor = F.col("above")
    col_names = table.frame.drop("node").columns
    skipped_ancestors = F.filter(
        "passed", lambda x: x.isNotNull() & ~x.eqNullSafe(ancestor)
    )
    recipients = F.array_append(skipped_ancestors, node)
    is_self = F.col("heir") == node
    agg_exprs = [
        (
            aggregates[name](name)
            if name in aggregates
            else F.max(F.when(is_self, F.col(name)))
        )
        for name in col_names
    ]
    while table.metrics["n_open"]:
        df = table.frame.withColumn("passed", F.array(ancestor))
        df = _jumped(table, df, df, {"passed": F.concat}).withColumn(
            "heir", F.explode(recipients)
        )
        df = df.groupBy("heir").agg(*agg_exprs).toDF("node", *col_names)
        table = _stored(df, replacing=table)
    return table.frame.select(*forest.columns)


def subtree_sizes(forest: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each subtree, including its root."""
    return fold_subtrees(forest.withColumn("size", F.lit(1).cast("long")), size=F.sum)


def build_euler_tour(forest: DataFrame, **combine: Combine) -> DataFrame:
    """Add each node's subtree ``size`` and its preorder index, ``enter``.

    Nodes are indexed from 0 across all trees, visiting siblings in ascending order, so a subtree
    occupies ``size`` consecutive indices starting at ``enter``. An ancestor test is then a range
    check (``in_subtree``), and routes of equal length sort in the order of their last nodes'
    indices. ``combine`` is passed to ``fold_paths`` and requires no additional job.
    """
    with_sizes = subtree_sizes(forest)
    offset = F.col("earlier") + F.col("parent").isNotNull().cast("long")
    with_offsets = (
        with_sibling_offsets(with_sizes).withColumn("enter", offset).drop("earlier")
    )
    return fold_paths(with_offsets, enter=operator.add, **combine)


def in_subtree(enter: str, root_enter: str, root_size: str) -> Column:
    """Test whether a ``build_euler_tour`` index is in the given subtree, including its root."""
    return (F.col(enter) - F.col(root_enter)).between(0, F.col(root_size) - 1)


def with_sibling_offsets(forest: DataFrame) -> DataFrame:
    """Add ``earlier``, the total ``size`` of the preceding siblings. Roots count as siblings."""
    hot_keys = HotKeys.find(forest, "parent")
    sibling_window = Window.partitionBy("parent").orderBy("node")
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    regular_df = hot_keys.other_rows(forest, "parent")
    regular_df = regular_df.withColumn(
        "earlier", F.zeroifnull(F.sum("size").over(preceding_window))
    )
    if not hot_keys:
        return regular_df
    hot_df = running_total(
        hot_keys.hot_rows(forest, "parent"), ["parent", "node"], "size", "earlier"
    )
    hot_df = materialize(hot_df).frame
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    starts = F.broadcast(
        hot_df.groupBy("parent").agg(F.min("earlier")).toDF("_family", "_start")
    )
    hot_df = hot_df.join(starts, F.col("parent").eqNullSafe(F.col("_family")))
    hot_df = hot_df.withColumn("earlier", F.col("earlier") - F.col("_start"))
    return regular_df.union(hot_df.select(*regular_df.columns))


def reconstruct_routes(
    forest: DataFrame, stop: Column | str = "node", wanted: Column | None = None
) -> DataFrame:
    """Add ``route``, the array of ``stop`` values on the path from the root to each node.

    Returns the rows that match ``wanted``, or all rows by default. ``hops`` must be each node's
    depth. As the jump stride grows, only nodes at levels that are multiples of it remain jump
    targets, and the rest are dropped unless they match ``wanted``. The cost is therefore about that
    of writing the requested routes, regardless of the number and length of the others.
    """
    level = F.col("hops").cast("long") + 1
    wanted = F.lit(True) if wanted is None else wanted
    table = materialize(forest, deepest=F.zeroifnull(F.max("hops")))
    df = table.frame.withColumns({"above": F.col("parent"), "route": F.array(stop)})
    stride, max_depth = 1, table.metrics["deepest"]
    while stride <= max_depth:
        if stride > 1:
            table = _stored(df, replacing=table)
            df = table.frame
        jump_targets = df.where(level % stride == 0)
        stride *= 1 + _jumps_per_job(table)
        # Jumps stop just below levels that are multiples of the new stride, so those are not read.
        jump_targets = jump_targets.where(level % stride != 0)
        needs_jump = (level - F.size("route")) % stride != 0
        df = df.where(wanted | (level % stride == 0))
        df = _jumped(table, df, jump_targets, {"route": F.concat}, needs_jump)
    return df.where(wanted).drop("above")


def _stored(
    rows: DataFrame, replacing: MaterializedTable | None = None
) -> MaterializedTable:
    table = materialize(rows, n_open=F.count("above"))
    if replacing:
        replacing.discard()
    return table


def _may_have_hot_keys(table: MaterializedTable) -> bool:
    return table.rows > HOT_KEY_THRESHOLD.of(table.frame.sparkSession)


def _jumps_per_job(table: MaterializedTable) -> int:
    """Return the jumps per job: 1 if hot keys are possible, as they are counted before each."""
    return (
        1
        if _may_have_hot_keys(table)
        else ITERATIONS_PER_JOB.of(table.frame.sparkSession)
    )


def _jumped(
    table: MaterializedTable,
    rows: DataFrame,
    targets: DataFrame,
    combine: Mapping[str, Combine],
    moves: Column | None = None,
) -> DataFrame:
    """Apply one job's pointer jumps from ``rows`` to ``targets``, both derived from ``table``.

    A row jumps only while ``moves`` is true for it.
    """
    ancestor, target = F.col("above"), F.col("_upper")
    moves = ancestor.isNotNull() if moves is None else moves
    targets = targets.select("node", F.struct(ancestor, *combine)).toDF(
        "above", "_upper"
    )
    should_combine = moves & target.isNotNull()
    updates = {
        name: F.when(should_combine, combine_fn(target[name], F.col(name))).otherwise(
            F.col(name)
        )
        for name, combine_fn in combine.items()
    }
    updates["above"] = F.when(moves, target["above"]).otherwise(ancestor)
    columns = [updates.get(name, F.col(name)).alias(name) for name in rows.columns]

    if _may_have_hot_keys(table):
        joined_df = skew_join(rows.where(moves), targets, "above", "left", by=["node"])
        return joined_df.select(*columns).union(rows.where(~moves))
    for _ in range(_jumps_per_job(table)):
        rows = rows.join(targets, "above", "left").select(*columns)
    return rows
