"""Distributed connected components for graphs that need not fit on one machine."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.tasks import Batches, Columns, map_partitions
from filinghouse.operators.joins import lookup_join
from filinghouse.scratch import cut_lineage


def connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to ``root``, its component's minimum.

    Roots have no row of their own. Each iteration partitions the edges by node, contracts each
    partition into stars centred on their minimum nodes, then applies one step of pointer jumping.
    The edge count never grows, and edges into a high-degree root stay spread across partitions.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = cut_lineage(edges.filter("node > root").distinct())
    n_partitions = max(1, math.ceil(edges.count() / links_per_task))
    while True:
        stars = map_partitions(
            edges.repartition(n_partitions, "node"),
            _contract_to_stars,
            "node long, root long",
        )
        stars = cut_lineage(stars)
        if _has_converged(stars):
            return stars.distinct()
        next_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        edges = lookup_join(stars, next_roots, "root").select(
            "node", F.coalesce("next_root", "root").alias("root")
        )


def _contract_to_stars(batches: Batches) -> Iterator[Columns]:
    edge_batches = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches), return_inverse=True)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    yield nodes[is_non_root], nodes[roots[is_non_root]]


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments = stars.select(F.explode(F.array("node", "root")).alias("node"), "root")
    conflicts = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflicts.filter("disputed").count() == 0
