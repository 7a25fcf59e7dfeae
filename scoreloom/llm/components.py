"""Distributed and in-memory connected components."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` in the edge list (`a`, `b`); connected nodes share a label.

    Each iteration contracts every node into the neighbour with the lowest freshly salted hash, which shrinks even a
    long chain by a constant factor. An iteration is one aggregation and two joins, so no task has to hold a whole
    component or a node's adjacency list in memory.
    """
    mappings = []
    for iteration in count():
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.array("a", "b").alias("pair")
        )
        neighbours = endpoints.select("node", F.explode("pair").alias("label"))
        min_hash_label = F.min_by("label", F.xxhash64(F.lit(iteration), "label")).alias(
            "label"
        )
        mapping = stored(neighbours.groupBy("node").agg(min_hash_label), "merged-nodes")
        mappings.append(mapping)
        edges = stored(
            edges.join(mapping.toDF("a", "new_a"), "a")
            .join(mapping.toDF("b", "new_b"), "b")
            .filter(F.col("new_a") != F.col("new_b"))
            .select(
                F.least("new_a", "new_b").alias("a"),
                F.greatest("new_a", "new_b").alias("b"),
            )
            .distinct(),
            "contracted-links",
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for prev_mapping in reversed(mappings):
        joined = prev_mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.select("node", F.coalesce("later", "label").alias("label"))
    return stored(labels, "components")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to the union-find array `roots`, which maps each node to the smallest in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
