"""Tests for approximate reach counts on a graph where many nodes link to a few hubs."""

import pytest
from pyspark.sql import functions as F

from tests.build import EDGE_SCHEMA, frame
from weftline.operators.graph.links import approx_reach_counts
from weftline.operators.skew import HotKeys


def test_hub_reach_is_fully_counted_without_propagating_hub_sketches(
    spark, monkeypatch
):
    original_join, joined_dfs = HotKeys.join, []
    monkeypatch.setattr(
        HotKeys,
        "join",
        lambda *args, **kwargs: joined_dfs.append(original_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    hubs = range(70)
    links = [(hub, 1_000 * (hub + 1) + page) for hub in hubs for page in range(150)]
    links += [(100 + hub, hub) for hub in hubs] + [(200, hub) for hub in hubs]
    links += [(300, 200), (400, 300)]
    reach_counts = dict(
        approx_reach_counts(frame(spark, EDGE_SCHEMA, links), 3)
        .where("node < 500")
        .collect()
    )
    expected = {200: 70 * 151 + 1, 300: 70 * 151 + 2, 400: 73}
    expected |= {hub: 151 for hub in hubs} | {100 + hub: 152 for hub in hubs}
    assert reach_counts == pytest.approx(expected, rel=0.15)
    assert joined_dfs[0].agg(F.max(F.length("sketch"))).first()[0] < 2**10
