"""Cluster near-duplicates using MinHash candidates from an LSH forest, verifying matches on the full shingle sets.

Documents with identical sets are deduplicated first. Connected candidates then form candidate groups (``area``),
and only the texts in those groups are shuffled. The result is exact within a group, regardless of its size:

1. The group is split into bounded blocks. Each also gets the most central document and is processed independently.
2. Documents left outside the group's largest component are compared with all its blocks, unless they have too many
   unique shingles to match anything. This prunes, for example, large sets of pages that share a template.

Tasks emit at most one edge per document rather than all pairs in a cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.arrays import matrix_to_binary
from wakeline.llm.frames import Arrays, map_pieces, text_slices, select_texts
from wakeline.llm.id_sets import among, not_among
from wakeline.llm.lsh_forest import LSHForest
from wakeline.llm.shingles import ShingleSets, find_similar_pairs
from wakeline.operators.graphs import connected_components, find_component_roots
from wakeline.operators.groups import map_sorted_groups
from wakeline.runtime import checkpoint

# Average number of documents in a full block; a long document occupies multiple slots.
BLOCK_DOCUMENTS = 500
_SHINGLES_PER_SLOT = 2000

# Use small blocks until a candidate group has enough of them for good parallelism.
_SMALL_BLOCK, _ENOUGH_BLOCKS = 64, 32


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: LSHForest
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Arrays:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.sizes(),
            "content": matrix_to_binary(shingle_sets.fingerprints()),
        }
        return columns | forest.describe(shingle_sets)

    schema = (
        "doc_id bigint, n_shingles bigint, content binary, paths binary, sketch binary"
    )
    return checkpoint(map_pieces(texts, compute_batch_signatures, schema))


def _confirm(
    texts: DataFrame, seats: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return edges connecting all similar documents per tile, given (``doc_id``, ``area``, ``tiles``) assignments."""

    def find_tile_edges(
        batch: pa.RecordBatch, is_tile_start: np.ndarray
    ) -> pa.RecordBatch:
        chunks = (
            ShingleSets.of(batch["text"][row_slice], shingle_words)
            for row_slice in text_slices(batch["text"])
        )
        shingle_sets = [shingles for chunk in chunks for shingles in chunk.split()]
        bounds = np.flatnonzero([*is_tile_start, True])
        pairs = [
            start + np.stack(find_similar_pairs(shingle_sets[start:end], percent))
            for start, end in zip(bounds, bounds[1:])
        ]
        ids = batch["doc_id"].to_numpy()
        roots = ids[find_component_roots(len(ids), *np.hstack(pairs))]
        return pa.record_batch({"source": ids, "target": roots}).filter(ids != roots)

    tiled_texts = texts.join(seats, "doc_id").selectExpr(
        "area", "explode(tiles) AS tile", "doc_id", "text"
    )
    edges = map_sorted_groups(
        tiled_texts,
        ["area", "tile"],
        ["doc_id"],
        find_tile_edges,
        "source bigint, target bigint",
    )
    return checkpoint(edges)


def _block_id(count: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count))


def _assign_first_pass_blocks(members: DataFrame, block_documents: int) -> DataFrame:
    """Assign each member to one block of its candidate group, replicating the most central member to every block."""
    n_small_blocks, n_full_blocks = (
        ceil(F.sum("places") / size) for size in (_SMALL_BLOCK, block_documents)
    )
    groups = members.groupBy("area").agg(
        greatest(n_full_blocks, least(n_small_blocks, lit(_ENOUGH_BLOCKS))).alias(
            "blocks"
        ),
        F.max(struct("closeness", "doc_id"))["doc_id"].alias("centre"),
    )
    tiles = when(expr("doc_id = centre"), expr("sequence(0, blocks - 1)")).otherwise(
        array(_block_id("blocks"))
    )
    return members.join(checkpoint(groups), "area").withColumn("tiles", tiles)


def _filter_link_candidates(
    texts: DataFrame, members: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Drop members that have too many unique shingles to match any other document in their candidate group.

    The symmetric difference of matching sets is at most (100 - percent) / (100 + percent) of their combined size.
    A set's ``slack`` is its share of that bound minus its unique shingles; a match needs a non-negative total slack.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Arrays:
        shingle_sets = ShingleSets.of(batch["text"], shingle_words)
        key_columns = {
            name: batch[name].to_numpy().repeat(shingle_sets.sizes())
            for name in ("area", "doc_id")
        }
        return key_columns | {"shingle": shingle_sets.values.view(np.int64)}

    member_texts = texts.join(members.select("doc_id", "area"), "doc_id")
    shingles = map_pieces(
        member_texts, explode_shingles, "area long, doc_id long, shingle long"
    ).groupBy("area", "shingle")
    unique_shingles = shingles.agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("doc_id")
    ).filter("holders = 1")
    slack = expr(f"{100 - percent} * n_shingles - {100 + percent} * coalesce(count, 0)")
    with_slack = checkpoint(
        members.join(
            unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
        ).withColumn("slack", slack)
    )
    max_slack = checkpoint(
        with_slack.groupBy("area").agg(F.max("slack").alias("most_slack"))
    )
    return with_slack.join(max_slack, "area").filter("slack + most_slack >= 0")


def _assign_second_pass_tiles(
    members: DataFrame, components: DataFrame, block_documents: int
) -> DataFrame:
    """Assign tiles pairing each block of documents outside a group's largest component with all the group's blocks."""
    members = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = members.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = members.groupBy("area", "component").agg(
        F.sum("places").alias("places")
    )
    groups = component_sizes.groupBy("area").agg(
        F.max(struct("places", "component"))["component"].alias("largest"),
        ceil((F.sum("places") - F.max("places")) / block_documents).alias(
            "stray_blocks"
        ),
    )
    n_blocks = col("blocks")
    member_tiles = transform(
        expr("sequence(0, stray_blocks - 1)"),
        lambda row: row * n_blocks + _block_id("blocks"),
    )
    unmatched_tiles = transform(
        expr("sequence(0, blocks - 1)"),
        lambda column: _block_id("stray_blocks") * n_blocks + column,
    )
    tiles = when(expr("component = largest"), member_tiles).otherwise(
        array_union(member_tiles, unmatched_tiles)
    )
    return members.join(
        checkpoint(groups.filter("stray_blocks > 0")), "area"
    ).withColumn("tiles", tiles)


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    shingle_words: int,
    percent: int,
    forest: LSHForest,
    block_documents: int,
) -> DataFrame:
    """Return (``node``, ``component``) for documents with a verified match, given deduplicated signatures."""
    candidates = forest.candidates(signatures, percent).groupBy("doc_id", "partner")
    candidates = checkpoint(candidates.agg(F.sum("closeness").alias("closeness")))
    candidate_edges = candidates.filter("doc_id != partner").selectExpr(
        "doc_id AS source", "partner AS target"
    )
    members = checkpoint(
        connected_components(candidate_edges)
        .selectExpr("node AS doc_id", "component AS area")
        .join(
            candidates.groupBy("doc_id").agg(F.sum("closeness").alias("closeness")),
            "doc_id",
        )
        .join(signatures.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("places", ceil(col("n_shingles") / _SHINGLES_PER_SLOT))
    )
    member_texts = checkpoint(among(texts, members).dropDuplicates(["doc_id"]))

    def verify_candidates(seats: DataFrame) -> DataFrame:
        return _confirm(
            member_texts,
            seats.select("doc_id", "area", "tiles"),
            shingle_words,
            percent,
        )

    first_pass = _assign_first_pass_blocks(members, block_documents)
    verified_edges = verify_candidates(first_pass)
    components = connected_components(verified_edges)
    unresolved = _filter_link_candidates(
        member_texts,
        first_pass.filter("blocks > 1").drop("tiles"),
        shingle_words,
        percent,
    )
    second_pass = checkpoint(
        _assign_second_pass_tiles(unresolved, components, block_documents)
    )
    return (
        components
        if second_pass.isEmpty()
        else connected_components(verified_edges.union(verify_candidates(second_pass)))
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    forest: LSHForest = LSHForest(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Documents match if their shingle sets (``shingle_words`` lowercase words per shingle) have a Jaccard similarity
    of at least ``percent``. Each component is identified by its minimum id, and that document is kept. Texts without
    words have no shingles and never match. Rows with a null id have no component and are kept.

    The default forest misses fewer than one in ten thousand matches at 80% similarity, and far fewer above that.
    There are no false positives.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is a percentage above 0."
        )
    texts = select_texts(docs)
    is_comparable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    signatures = _compute_signatures(texts, shingle_words, forest)
    representative = F.min(struct("doc_id", "n_shingles", "paths", "sketch")).alias(
        "first"
    )
    deduplicated = (
        signatures.filter(is_comparable)
        .groupBy("content")
        .agg(representative, F.count("*").alias("copies"))
    )
    deduplicated = checkpoint(deduplicated.select("content", "copies", "first.*"))

    components = _find_components(
        texts, deduplicated, shingle_words, percent, forest, block_documents
    )
    originals = deduplicated.filter("copies > 1").selectExpr(
        "content", "doc_id AS original"
    )
    result = signatures.select("doc_id", "n_shingles", "content").join(
        originals, "content", "left"
    )
    result = result.withColumn(
        "node", coalesce(when(is_comparable, col("original")), "doc_id")
    )
    result = result.join(checkpoint(components), "node", "left")
    result = result.withColumn("component_id", coalesce("component", "node"))
    return result.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Deduplicate ``docs``, keeping one document per cluster as selected by ``find_near_duplicates``."""
    return not_among(
        docs,
        find_near_duplicates(docs, shingle_words, percent, forest).filter("NOT kept"),
    )
