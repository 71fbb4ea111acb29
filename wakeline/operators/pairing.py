"""Merge the two parts of Class B static reports (type 24): A has the name, B the type, call sign and dimensions.

A part *follows* the vessel's previous part if one is A, the other is B, and it arrives within the timeout. In a chain
of parts that follow each other, the second merges with the first, the fourth with the third, and so on. To avoid skew
from high-volume transmitters, chain positions are computed with window functions partitioned by short blocks of
arrival time. State is carried across block boundaries by a second window over one summary row per block.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from wakeline.functions.clock import MICROS_PER_SECOND
from wakeline.schemas import (
    DIMENSIONS,
    RECORD_FIELDS,
    get_column_types,
    conform_to_schema,
    build_typed_projection,
)

PAIR_TIMEOUT_SECONDS = 300

_PART_A_FIELDS = ("mmsi", "repeat_indicator", "vessel_name")
_PART_B_FIELDS = ("ship_type", "call_sign", "vendor_id", *DIMENSIONS)
_SHARED_FIELDS = ("received_timestamp", "source_station", "source_topic")

# Each time block spans 2^23 microseconds, about eight seconds.
_BLOCK_BITS = 23
_WITHIN_BLOCK_WINDOW = (
    "OVER (PARTITION BY vessel, block ORDER BY half.ingest_ts, half.seq)"
)
_ACROSS_BLOCKS_WINDOW = "OVER (PARTITION BY vessel ORDER BY block)"


def select_type24_parts(records: DataFrame) -> DataFrame:
    """Select the type 24 parts, keeping only the columns needed for merging."""
    columns = [
        "seq",
        "ingest_ts",
        "part_number",
        *_PART_A_FIELDS,
        *_PART_B_FIELDS,
        *_SHARED_FIELDS,
    ]
    return records.filter("part_number IS NOT NULL").select(*columns)


def _within_timeout_sql(earlier_ts: str, later_ts: str, timeout_seconds: int) -> str:
    return f"unix_micros({later_ts}) - unix_micros({earlier_ts}) < {timeout_seconds * MICROS_PER_SECOND}"


def _follows_sql(earlier: str, later: str, timeout_seconds: int) -> str:
    """Build a SQL predicate for whether the ``later`` part follows the ``earlier`` one; false if either is null."""
    is_opposite_part = f"({earlier}.part_number = 0) != ({later}.part_number = 0)"
    return f"coalesce({is_opposite_part} AND {_within_timeout_sql(f'{earlier}.ingest_ts', f'{later}.ingest_ts', timeout_seconds)}, false)"


def _compute_block_boundaries(
    ranked_parts: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return the parts just ``before`` and ``after`` each block, and the chain length ``carried`` into it."""
    agg_exprs = [
        "min(half) AS head",
        "max(half) AS tail",
        "count(*) AS size",
        "max(inner_start) AS last_start",
    ]
    return (
        ranked_parts.groupBy("vessel", "block")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "*",
            f"lag(tail) {_ACROSS_BLOCKS_WINDOW} AS before",
            f"lead(head) {_ACROSS_BLOCKS_WINDOW} AS after",
            f"sum(size) {_ACROSS_BLOCKS_WINDOW} - size AS earlier",
        )
        .selectExpr(
            "*", f"{_follows_sql('before', 'head', timeout_seconds)} AS continued"
        )
        .selectExpr(
            "*",
            f"max(earlier + coalesce(last_start, IF(continued, NULL, 0))) {_ACROSS_BLOCKS_WINDOW} AS chain_start",
        )
        .selectExpr(
            "*",
            f"IF(continued, earlier - lag(chain_start) {_ACROSS_BLOCKS_WINDOW}, 0) AS carried",
        )
        .select("vessel", "block", "before", "after", "carried")
    )


def link_parts(
    parts: DataFrame, timeout_seconds: int = PAIR_TIMEOUT_SECONDS
) -> DataFrame:
    """Link each part (``half``) to the vessel's ``previous`` and ``next`` parts.

    ``completes`` flags the second part of a pair, and ``alone`` flags an unpaired part.
    """
    # Packing rows into a struct and using non-nullable keys lets the windows and aggregates share one shuffle.
    partitioned_parts = parts.selectExpr(
        "coalesce(mmsi, 0) AS vessel",
        f"coalesce(shiftright(unix_micros(ingest_ts), {_BLOCK_BITS}), 0) AS block",
        f"struct(ingest_ts, seq, {', '.join(parts.drop('ingest_ts', 'seq').columns)}) AS half",
    ).repartition("vessel", "block")
    ranked_parts = partitioned_parts.selectExpr(
        "*",
        f"lag(half) {_WITHIN_BLOCK_WINDOW} AS previous",
        f"row_number() {_WITHIN_BLOCK_WINDOW} - 1 AS place",
    ).selectExpr(
        "*",
        f"IF(place = 0 OR {_follows_sql('previous', 'half', timeout_seconds)}, NULL, place) AS inner_start",
    )
    return (
        ranked_parts.selectExpr(
            "*",
            f"lead(half) {_WITHIN_BLOCK_WINDOW} AS next",
            f"max(inner_start) {_WITHIN_BLOCK_WINDOW} AS chain_start",
        )
        .join(
            _compute_block_boundaries(ranked_parts, timeout_seconds).hint("merge"),
            ["vessel", "block"],
        )
        .selectExpr(
            "half",
            "coalesce(previous, before) AS previous",
            "coalesce(next, after) AS next",
            "(place - coalesce(chain_start, -carried)) % 2 = 1 AS completes",
        )
        .selectExpr(
            "*",
            f"NOT completes AND NOT {_follows_sql('half', 'next', timeout_seconds)} AS alone",
        )
    )


def get_pending_parts(linked_parts: DataFrame) -> DataFrame:
    """Return each vessel's last part if it is still unpaired, since later input may complete it."""
    return linked_parts.filter("NOT completes AND next IS NULL").select("half.*")


def merge_paired_parts(linked_parts: DataFrame) -> DataFrame:
    """Merge each pair into one record with the later part's arrival time. Fields absent from both parts are null."""
    pairs = linked_parts.filter("completes").selectExpr(
        "half",
        "IF(half.part_number = 0, half, previous) AS a",
        "IF(half.part_number = 0, previous, half) AS b",
    )
    field_exprs = (
        {"message_id": "24"}
        | {name: f"a.{name}" for name in _PART_A_FIELDS}
        | {name: f"b.{name}" for name in _PART_B_FIELDS}
        | {name: f"coalesce(a.{name}, b.{name})" for name in _SHARED_FIELDS}
    )
    return pairs.selectExpr(
        "half.seq",
        "half.ingest_ts",
        "true AS type24_joined",
        *build_typed_projection(RECORD_FIELDS, field_exprs),
    )


def union_merged_records(records: DataFrame, merged_records: DataFrame) -> DataFrame:
    """Union ``records`` with ``merged_records``, distinguishing them by the ``type24_joined`` flag."""
    unmerged_records = records.withColumn("type24_joined", lit(False))
    return unmerged_records.union(
        conform_to_schema(merged_records, get_column_types(unmerged_records))
    )


def pair_type24_records(
    records: DataFrame, timeout_seconds: int = PAIR_TIMEOUT_SECONDS
) -> DataFrame:
    """Append merged type 24 records to a batch of records. Only the type 24 parts are shuffled."""
    return union_merged_records(
        records,
        merge_paired_parts(link_parts(select_type24_parts(records), timeout_seconds)),
    )


def find_unpaired_parts(
    records: DataFrame, now: Column, timeout_seconds: int = PAIR_TIMEOUT_SECONDS
) -> DataFrame:
    """Return unpaired parts with their status: REPLACED by the next part, EXPIRED as of ``now``, or still PENDING."""
    linked_parts = link_parts(
        select_type24_parts(records).select("seq", "ingest_ts", "mmsi", "part_number"),
        timeout_seconds,
    )
    is_replaced, is_pending = (
        _within_timeout_sql("half.ingest_ts", later_ts, timeout_seconds)
        for later_ts in ("next.ingest_ts", "now")
    )
    return (
        linked_parts.filter("alone")
        .withColumn("now", now)
        .selectExpr(
            *(f"half.{name}" for name in ("seq", "ingest_ts", "mmsi", "part_number")),
            f"CASE WHEN {is_replaced} THEN 'REPLACED' WHEN {is_pending} THEN 'PENDING' ELSE 'EXPIRED' END AS fate",
            f"IF({is_replaced}, next.seq, NULL) AS replaced_by",
        )
    )
