"""Candidate search with an LSH forest, represented as multiple sort orders of MinHash signatures.

A document's path in a tree is a sequence of MinHash labels. Sorting makes paths with the longest common prefix
adjacent, so a window around a document covers the smallest enclosing subtree with enough rows. The effective depth
therefore adapts to the data: one or two labels in sparse regions, the full path in dense clusters.
Rows are range-partitioned evenly, so large clusters are spread across tasks without skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode, substring, xxhash64

from wakeline.llm.arrays import binary_to_matrix, matrix_to_binary
from wakeline.llm.shingles import ShingleSets
from wakeline.operators.graphs import find_component_roots
from wakeline.runtime import checkpoint

SKETCH_BITS = 256

# Prune pairs whose sketch distance is over this many standard deviations above the mean at the similarity threshold.
_SKETCH_SIGMAS = 5

_LEAF_COLUMNS = ["tree", "path", "doc_id", "sketch"]
_WALK_SCHEMA = "tree int, path binary, doc_id bigint, sketch binary, partner bigint, closeness bigint"


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest of ``trees`` sort orders, each keyed by a path of ``depth`` one-byte labels.

    Each document is compared with the ``reach`` rows before and after it.
    """

    trees: int = 20
    depth: int = 12
    reach: int = 16
    seed: int = 0

    def describe(self, shingle_sets: ShingleSets) -> dict[str, pa.Array]:
        """Compute each set's ``paths`` for all trees and its 1-bit MinHash ``sketch``."""
        signatures = shingle_sets.signatures(
            max(self.trees * self.depth, SKETCH_BITS), self.seed
        )
        labels = signatures[:, : self.trees * self.depth].astype(np.uint8)
        bits = np.packbits(signatures[:, :SKETCH_BITS] >= np.uint64(2**63), axis=1)
        return {"paths": matrix_to_binary(labels), "sketch": matrix_to_binary(bits)}

    def _meet_neighbours(
        self, leaves: pa.RecordBatch, max_distance: int
    ) -> pa.RecordBatch:
        """For each sorted leaf with a candidate, return its component's minimum id and its closeness score."""
        ids = leaves["doc_id"].to_numpy()
        sketches = binary_to_matrix(leaves["sketch"]).view(np.uint64)
        branch_keys = (
            256 * leaves["tree"].to_numpy() + binary_to_matrix(leaves["path"])[:, 0]
        )
        closeness = np.zeros(len(ids), np.int64)
        edges = []
        for offset in range(1, self.reach + 1):
            left_idx = np.flatnonzero(branch_keys[offset:] == branch_keys[:-offset])
            distances = np.bitwise_count(
                sketches[left_idx] ^ sketches[left_idx + offset]
            ).sum(axis=1, dtype=np.int64)
            is_candidate = distances <= max_distance
            edges.append(
                np.stack([left_idx[is_candidate], left_idx[is_candidate] + offset])
            )
            for endpoints in edges[-1]:
                closeness[endpoints] += max_distance + 1 - distances[is_candidate]

        roots = find_component_roots(len(ids), *np.hstack(edges))
        min_ids = ids.copy()
        np.minimum.at(min_ids, roots, ids)
        return _build_walk_batch(
            leaves.select(["doc_id"]), partner=min_ids[roots], closeness=closeness
        ).filter(closeness > 0)

    def _walk(self, sorted_leaves: DataFrame, percent: int) -> DataFrame:
        """Return each partition's candidates, plus its boundary rows for comparison across partitions."""
        flip_prob = (100 - percent) / 200
        max_distance = int(
            SKETCH_BITS * flip_prob
            + _SKETCH_SIGMAS * (SKETCH_BITS * flip_prob * (1 - flip_prob)) ** 0.5
        )

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tail, rows_seen = None, 0
            for batch in batches:
                yield _build_walk_batch(batch[: max(0, self.reach - rows_seen)])
                leaves = batch if tail is None else pa.concat_batches([tail, batch])
                yield self._meet_neighbours(leaves, max_distance)
                tail = leaves[-self.reach :]
                rows_seen = rows_seen + len(batch)
            if rows_seen > self.reach:
                yield _build_walk_batch(tail[self.reach - rows_seen :])

        return sorted_leaves.select(_LEAF_COLUMNS).mapInArrow(
            scan_partition, _WALK_SCHEMA
        )

    def candidates(self, signatures: DataFrame, percent: int) -> DataFrame:
        """Return (``doc_id``, ``partner``, ``closeness``) rows connecting neighbors that may be ``percent`` similar.

        The output has about one row per tree for each document with a candidate, rather than one per pair. Total
        closeness is highest for the most central document in a near-duplicate cluster.
        """
        paths = [
            substring("paths", tree * self.depth + 1, self.depth)
            for tree in range(self.trees)
        ]
        leaves = signatures.select(
            "doc_id", "sketch", posexplode(array(*paths)).alias("tree", "path")
        )
        # Break ties with a per-tree hash so documents with equal paths get different neighbors in each tree.
        sort_keys = ["tree", "path", xxhash64("tree", "doc_id")]
        within_partition = checkpoint(
            self._walk(
                leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
                percent,
            )
        )
        cross_partition = self._walk(
            within_partition.filter("partner IS NULL")
            .repartition("tree")
            .sortWithinPartitions(*sort_keys),
            percent,
        )
        return (
            within_partition.union(cross_partition)
            .filter("partner IS NOT NULL")
            .select("doc_id", "partner", "closeness")
        )


def _build_walk_batch(
    leaves: pa.RecordBatch, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Build a batch matching ``_WALK_SCHEMA``, filling missing columns with nulls."""
    types = [pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    schema = pa.schema(zip([*_LEAF_COLUMNS, "partner", "closeness"], types))
    columns = dict(zip(leaves.column_names, leaves.columns)) | extra_columns
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(len(leaves), field.type))
            for field in schema
        ],
        schema,
    )
