"""Connected components of an edge list by iterative contraction (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from lodgelex.llm.corpus import stage_and_count, stage_and_measure
from lodgelex.operators.joins import salted_join

LINKS = "node bigint, root bigint"

LINKS_PER_TASK = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node after adding the edges ``(left[i], right[i])``."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``nodes`` must be sorted."""
    is_child = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[roots[is_child]]})


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return an edge from each non-root node to its component's smallest node, and the edge count.

    ``edges`` point from a ``node`` to a smaller ``root``. In each iteration, every task contracts a
    bounded partition of the edges into stars, then each edge is redirected to its root's root
    (pointer jumping). The edge count never grows, and no task needs to hold a whole component.
    """
    edges, n_edges = stage_and_count(edges)
    while n_edges > LINKS_PER_TASK:
        partitioned_edges = edges.repartition(1 + n_edges // LINKS_PER_TASK, "node")
        star_edges, _ = stage_and_count(
            partitioned_edges.mapInArrow(_contract_edges, LINKS)
        )
        next_roots, n_nodes = stage_and_count(
            star_edges.groupBy("node").agg(F.min("root")).toDF("root", "next_root")
        )
        updated_edges, metrics = stage_and_measure(
            salted_join(star_edges, next_roots, ["root"], "left")
            .groupBy("node", coalesce("next_root", "root").alias("root"))
            .agg(count("next_root").alias("n_moves")),
            n_links="count(*)",
            n_moves="sum(n_moves)",
        )
        edges = updated_edges.drop("n_moves")
        n_edges = metrics["n_links"]
        if n_edges == n_nodes and not metrics["n_moves"]:
            return edges, n_edges
    return stage_and_count(edges.coalesce(1).mapInArrow(_contract_edges, LINKS))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1).ravel(), return_inverse=True
        )
        yield build_star_edges(
            nodes, merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))
        )
