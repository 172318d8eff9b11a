"""Root resolution for parent-child hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.functions.values import or_zero
from filinghouse.operators.joins import lookup_join
from filinghouse.scratch import cut_lineage


def find_roots(edges: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and its ``depth`` below that root.

    ``edges`` has one row per node that has a parent; a root is a parent with no row of its own.
    Nodes whose path leads into a cycle have no root and are omitted.

    Uses pointer jumping: each iteration advances an unresolved node to its ancestor's ancestor,
    so a chain of length n takes about log2(n) iterations. The unresolved node closest to a root
    always resolves in the next iteration, so once an iteration resolves nothing, all remaining
    paths lead into cycles.
    """
    paths = edges.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("settled"),
    )
    resolved, unresolved = paths.limit(0), paths
    while True:
        updated = cut_lineage(
            _jump_pointers(unresolved, unresolved.unionByName(resolved))
        )
        newly_resolved = updated.filter("settled")
        if newly_resolved.isEmpty():
            break
        resolved = resolved.unionByName(newly_resolved)
        unresolved = updated.filter(~F.col("settled"))
    return resolved.select(
        F.col("node").alias(node_col), F.col("ancestor").alias("root"), "depth"
    )


def _jump_pointers(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    next_hops = paths.toDF("ancestor", "next_ancestor", "next_depth", "next_settled")
    return lookup_join(unresolved, next_hops, "ancestor").select(
        "node",
        F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (F.col("depth") + or_zero("next_depth")).alias("depth"),
        F.coalesce("next_settled", F.lit(True)).alias("settled"),
    )
