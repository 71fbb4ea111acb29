"""Connected components and PageRank over edge DataFrames with bigint node IDs."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wakeline.runtime import checkpoint, compute_task_count

# Maximum number of edges that one task holds in memory.
EDGES_PER_TASK = 2_000_000

_RANK_TOLERANCE = 1e-13


def _load_edges(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray] | None:
    """Return a partition's edges, its sorted node IDs, and each edge's source and target index into those IDs."""
    batch_list = list(batches)
    if not batch_list:
        return None
    edges = pa.Table.from_batches(batch_list)
    nodes, endpoint_indices = np.unique(
        np.concatenate([edges["source"], edges["target"]]), return_inverse=True
    )
    return edges, nodes, endpoint_indices[: len(edges)], endpoint_indices[len(edges) :]


def find_component_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its component. Edges are undirected."""
    roots = np.arange(num_nodes)
    while not np.array_equal(
        source_roots := roots[sources], target_roots := roots[targets]
    ):
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _label_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node ID reachable using only this partition's edges."""
    if graph := _load_edges(batches):
        _, nodes, sources, targets = graph
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[find_component_roots(len(nodes), sources, targets)],
            }
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with the smallest ID in its ``component``.

    Each iteration range-partitions the edges evenly, which also splits high-degree nodes, and contracts each
    partition locally. A node shared by several partitions links their roots, forming the next, smaller graph.
    Paths shrink by a constant factor per iteration, so their length has little effect on the iteration count.
    """
    levels = []
    bidirectional_sql = "stack(2, source, target, target, source) AS (source, target)"
    edges = checkpoint(edges.select("source", "target"))
    while True:
        num_tasks = compute_task_count(
            edges.sparkSession, 2 * edges.count(), edges_per_task // 4, edges_per_task
        )
        partitioned_edges = edges.selectExpr(bidirectional_sql)
        partitioned_edges = (
            partitioned_edges.repartitionByRange(num_tasks, "source", "target")
            if num_tasks > 1
            else partitioned_edges.coalesce(1)
        )
        roots = checkpoint(
            partitioned_edges.mapInArrow(
                _label_partition_components, "node bigint, root bigint"
            )
        )
        if num_tasks == 1:
            break
        parents = roots.groupBy("node").agg(F.min("root").alias("parent"))
        levels.append(parents)
        root_links = roots.join(parents, "node").filter("root != parent")
        edges = checkpoint(
            root_links.selectExpr("root AS source", "parent AS target").distinct()
        )

    components = roots.withColumnRenamed("root", "component")
    for parents in reversed(levels):
        resolved_df = parents.join(
            components.withColumnRenamed("node", "parent"), "parent", "left"
        )
        components = resolved_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return components


def _max_rank_iterations(damping: float) -> int:
    """Return an upper bound on the iterations to converge; each one scales the error by at most ``damping``."""
    return math.ceil(math.log(_RANK_TOLERANCE) / math.log(damping))


def _rank_small_graph(
    batches: Iterable[pa.RecordBatch], damping: float
) -> Iterator[pa.RecordBatch]:
    if graph := _load_edges(batches):
        edges, nodes, sources, targets = graph
        weights = edges["share"].to_numpy()
        scores = np.full(len(nodes), 1 / len(nodes))
        for _ in range(_max_rank_iterations(damping)):
            incoming_scores = damping * np.bincount(
                targets, scores[sources] * weights, len(nodes)
            )
            scores = incoming_scores + (1 - incoming_scores.sum()) / len(nodes)
        yield pa.record_batch({"node": nodes, "score": scores})


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given one (``source``, ``target``, ``weight``) row per link.

    Rank not propagated along links, including that of dangling nodes, is redistributed evenly to all nodes.
    Convergence takes up to 200 iterations, which run as joins unless the edges fit in a single task.
    """
    out_weights = links.groupBy("source").agg(F.sum("weight").alias("total"))
    # Zero-weight self-loops keep nodes without incoming edges in the result.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    normalized_links = links.join(out_weights, "source").selectExpr(
        "source", "target", "weight / total AS share"
    )
    edges = checkpoint(normalized_links.union(self_loops))
    if edges.count() <= edges_per_task:
        return edges.coalesce(1).mapInArrow(
            partial(_rank_small_graph, damping=damping), "node bigint, score double"
        )

    num_nodes = nodes.count()
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    for _ in range(_max_rank_iterations(damping)):
        scored_edges = edges.join(scores.withColumnRenamed("node", "source"), "source")
        incoming_scores = checkpoint(
            scored_edges.groupBy(col("target").alias("node")).agg(
                (damping * F.sum(col("score") * col("share"))).alias("received"),
                F.max(expr("IF(source = target, score, NULL)")).alias("old_score"),
            )
        )
        residual_mass = 1 - incoming_scores.agg(F.sum("received")).first()[0]
        updated_scores = incoming_scores.withColumn(
            "score", col("received") + residual_mass / num_nodes
        )
        scores = updated_scores.select("node", "score")
        if (
            updated_scores.selectExpr("sum(abs(score - old_score))").first()[0]
            < _RANK_TOLERANCE
        ):
            break
    return scores
