"""Distributed connected components for graphs of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import CheckpointScope


def connected_components(edges: DataFrame, checkpoints: CheckpointScope) -> DataFrame:
    """Return the component ``group`` of each ``node`` in the edges ``a``-``b``, ignoring self-loops.

    Each component is labelled with one of its nodes. Every round merges nodes into neighbours by
    random priority, which shrinks even a long chain by a constant factor, until no edges remain.
    """
    edges = checkpoints.table(edges.filter(F.col("a") != F.col("b")))
    components = edges.select(
        F.col("a").alias("node"), F.col("a").alias("group")
    ).limit(0)
    mappings = []
    while not edges.isEmpty():
        mapping = checkpoints.table(
            _merge_neighbours(edges, checkpoints, seed=len(mappings))
        )
        mappings.append(mapping)
        edges = checkpoints.table(contract_edges(edges, mapping))
    for mapping in reversed(mappings):
        components = relabel_nodes(mapping, "group", components)
    return checkpoints.table(components)


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label. Unmatched nodes are unchanged."""
    labels = components.select(
        F.col("node").alias(column), F.col("group").alias("label")
    )
    labelled = df.join(labels, column, "left").withColumn(
        column, F.coalesce("label", column)
    )
    return labelled.select(*df.columns)


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel edge endpoints by component, dropping self-loops and duplicate edges."""
    relabelled = relabel_nodes(relabel_nodes(edges, "a", components), "b", components)
    return get_undirected_edges(relabelled.filter(F.col("a") != F.col("b")), "a", "b")


def get_undirected_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the distinct pairs from two columns, ordered so that ``a <= b``."""
    return df.select(
        F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")
    ).distinct()


def _merge_neighbours(
    edges: DataFrame, checkpoints: CheckpointScope, seed: int
) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's own, whichever hashes lower.

    The second hop collapses a star graph in a single round.
    """

    def priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("lot"), F.col(node).alias("id")
        )

    directed_edges = (
        F.struct(F.col(u).alias("node"), priority(v).alias("near"))
        for u, v in ("ab", "ba")
    )
    neighbours = edges.select(F.inline(F.array(*directed_edges))).groupBy("node")
    first_hop = checkpoints.table(neighbours.agg(F.min("near").alias("near")))
    second_hop = first_hop.select(
        F.col("node").alias("via"), F.col("near").alias("far")
    )
    joined = first_hop.withColumn("via", F.col("near.id")).join(second_hop, "via")
    return joined.select("node", F.least("near", "far")["id"].alias("group"))
