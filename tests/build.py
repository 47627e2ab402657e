"""Builders for small synthetic test inputs, including edge cases found in real data."""

import math
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LARGE_ID = 10**12

EDGE_SCHEMA = "src long, dst long"
WEIGHTED_EDGE_SCHEMA = "src long, dst long, weight double"
SET_SCHEMA = "id long, elements array<string>"


def frame(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def single_column_frame(spark, schema, values):
    return frame(spark, schema, [(value,) for value in values])


def sets_frame(spark, sets):
    return frame(
        spark,
        SET_SCHEMA,
        [(key, sorted(value, reverse=True)) for key, value in sets.items()],
    )


def write_text_file(directory, lines):
    path = Path(directory) / "input.txt"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_files(path):
    """Return the lines of each part file, ordered by file name."""
    part_files = sorted(Path(path).glob("part-*"))
    return [
        part_file.read_text(encoding="utf-8").split("\n")[:-1]
        for part_file in part_files
    ]


def read_output_lines(path):
    return [line for lines in read_output_files(path) for line in lines]


def road_network(seed, n_nodes=30):
    """Edges with ties, a hub, negative weights and cycles of weight 0, but no negative cycle."""
    rng = random.Random(seed)
    nodes = [*range(n_nodes - 2), -5, LARGE_ID]
    potential = {node: rng.randrange(4) for node in nodes}
    endpoints = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(2 * n_nodes)]
    edges = [
        (a, b, rng.choice([0, 0.5, 1, 1]) + potential[b] - potential[a])
        for a, b in endpoints
    ]
    for node in rng.sample(nodes, n_nodes * 2 // 3):
        edges += [
            (0, node, 6 + potential[node] - potential[0]),
            (node, 0, 6 + potential[0] - potential[node]),
        ]
    edges += [(0, leaf, 1) for leaf in range(200, 240)]
    edges = [(a, b, float(weight)) for a, b, weight in edges + edges[:5]]
    invalid_edges = [(None, 1, 1.0), (1, None, 1.0), (0, 777, None), (0, 778, math.nan)]
    return [*edges, (900, 901, 1.0), *invalid_edges, (0, 779, -math.inf)]


def bidirectional_path(nodes, weight=1.0):
    return [
        edge for a, b in pairwise(nodes) for edge in ((a, b, weight), (b, a, weight))
    ]


def sparse_networks(n_networks):
    """Generate small disjoint graphs with many chains, cycles, one-way edges and dead ends."""
    rng = random.Random(5)
    edges = [(1, 1, -1.0), (2, None, 1.0), (2, 3, None)]
    for first_id in range(100, 100 * n_networks + 100, 100):
        nodes = range(first_id, first_id + rng.randrange(3, 14))
        for _ in range(rng.randrange(1, 4)):
            path = rng.sample(nodes, rng.randrange(2, min(len(nodes), 7) + 1))
            path += path[:1] * rng.randrange(2)
            path_edges = [
                edge for edge in bidirectional_path(path) if rng.random() < 0.85
            ]
            edges += [
                (a, b, rng.choice([0.0, 0.5, 1.0]) + b % 3 - a % 3)
                for a, b, _ in path_edges
            ]
    return edges


def link_graph(seed, n_nodes=40):
    """Generate links with a hub, duplicates, self-loops, several components and null endpoints."""
    rng = random.Random(seed)
    pages = range(1, n_nodes)
    links = [(rng.choice(pages), rng.choice(pages)) for _ in range(n_nodes * 3 // 2)]
    links += [(node, 0) for node in pages[::2]]
    links += [(0, leaf) for leaf in range(200, 260)]
    cycle = [(LARGE_ID, 101), (101, 102), (102, LARGE_ID), (102, 103)]
    return [
        *links,
        *links[:9],
        *cycle,
        (500, 500),
        (None, 3),
        (600, None),
        (None, None),
    ]


def set_catalog(seed):
    """Generate near-duplicate set clusters, a hot element, and duplicate, large and empty sets."""
    rng = random.Random(seed)
    sets = []
    for cluster in range(8):
        pool = [f"f{cluster}e{index}" for index in range(12)] + [
            "popular",
            "common",
            "Common",
        ]
        current = set(rng.sample(pool, rng.randrange(1, 11)))
        for _ in range(rng.randrange(2, 7)):
            sets.append(set(current))
            current ^= set(rng.sample(pool, rng.randrange(3)))
    sets += [
        {f"long{start + index}" for index in range(120)} for start in range(0, 100, 10)
    ]
    sets += [{"copy", "of", "this", "popular"}] * 12
    sets += [{"copy", "of", "this", f"unique{index}"} for index in range(8)]
    sets += [{"popular", f"lone{index}"} for index in range(8)]
    sets += [{"popular"}, set(), set(), {"only here"}]
    ids = rng.sample([*range(-3, 150), LARGE_ID], len(sets))
    return dict(zip(ids, sets, strict=True))
