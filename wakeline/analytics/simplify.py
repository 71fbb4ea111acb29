"""Simplify tracks with time-aware Douglas-Peucker: each dropped fix is within tolerance of its interpolated position.

A span is the sequence of fixes between two retained fixes, and can be processed independently. Spans that fit
in one task are simplified there in batches. Oversized spans are first split using distributed aggregations,
which find the fix with the maximum deviation without collecting the span in one place.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, struct, when

from wakeline.analytics.fixes import COORDINATE_COLUMNS, TRACK_COLUMNS, event_time
from wakeline.analytics.tracks import with_segments
from wakeline.functions.geo import (
    array_distance_km,
    array_wrap_degrees,
    distance_km,
    position_struct,
    interpolate,
)
from wakeline.operators.groups import map_sorted_groups
from wakeline.runtime import checkpoint, lookup_table

TOLERANCE_KM = 0.1
FIXES_PER_TASK = 500_000

_SPAN_KEYS = ["mmsi", "segment_no", "span"]


def _simplify_spans(
    spans: pa.RecordBatch, starts: np.ndarray, tolerance_km: float
) -> pa.RecordBatch:
    """Return the retained fixes for a batch of spans. Each iteration splits all spans that exceed the tolerance."""
    second, lat, lon = (
        spans[name].to_numpy() for name in ("second", *COORDINATE_COLUMNS)
    )
    keep_mask = starts | np.append(starts[1:], True)
    anchors = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, pending)
    left = anchors[next_anchor - 1]
    right = anchors[next_anchor]
    while len(pending):
        fraction = (second[pending] - second[left]) / (second[right] - second[left])
        expected_lat = lat[left] + (lat[right] - lat[left]) * fraction
        expected_lon = array_wrap_degrees(
            lon[left] + array_wrap_degrees(lon[right] - lon[left]) * fraction
        )
        deviation = array_distance_km(
            expected_lat, expected_lon, lat[pending], lon[pending]
        )

        is_span_start = np.append(True, left[1:] != left[:-1])
        span_offsets = np.flatnonzero(is_span_start)
        span_ids = np.cumsum(is_span_start) - 1
        max_deviation = np.maximum.reduceat(deviation, span_offsets)[span_ids]
        pivot = np.minimum.reduceat(
            np.where(deviation == max_deviation, pending, len(keep_mask)), span_offsets
        )[span_ids]
        exceeds_tolerance = max_deviation > tolerance_km
        keep_mask[pivot[exceeds_tolerance]] = True

        still_pending = exceeds_tolerance & (pending != pivot)
        left = np.where(pending > pivot, pivot, left)[still_pending]
        right = np.where(pending < pivot, pivot, right)[still_pending]
        pending = pending[still_pending]
    return spans.filter(keep_mask)


def _split_at_max_deviation(spans: DataFrame, tolerance_km: float) -> DataFrame:
    """Run one split iteration on oversized spans. The pivot ends one span; a copy flagged ``borrowed`` starts the next."""
    point = struct("second", *COORDINATE_COLUMNS)
    endpoints = spans.groupBy(*_SPAN_KEYS).agg(
        F.min(point).alias("first"), F.max(point).alias("last")
    )
    with_endpoints = spans.join(lookup_table(endpoints), _SPAN_KEYS)

    deviation = distance_km(
        interpolate(col("first"), col("last"), col("second")), position_struct()
    )
    is_interior = expr("second > first.second AND second < last.second")
    pivot_second = F.min(
        when(is_interior & (deviation > tolerance_km), struct(-deviation, "second"))
    )["second"]
    pivots = with_endpoints.groupBy(*_SPAN_KEYS).agg(pivot_second.alias("pivot"))
    sides_expr = (
        "IF(second = pivot, array(false, true), array(coalesce(second > pivot, false)))"
    )
    return (
        with_endpoints.join(lookup_table(pivots), _SPAN_KEYS)
        .filter(isnotnull("pivot") | ~is_interior)
        .withColumn("later", explode(expr(sides_expr)))
        .withColumn("span", expr("IF(later, pivot, span)"))
        .withColumn("borrowed", expr("borrowed OR (later AND second = pivot)"))
    )


def simplify(
    fixes: DataFrame,
    tolerance_km: float = TOLERANCE_KM,
    fixes_per_task: int = FIXES_PER_TASK,
) -> DataFrame:
    """Simplify each track segment and return the retained fixes with their ``segment_no``."""
    ready_spans = []
    pending = with_segments(fixes.select(*TRACK_COLUMNS))
    pending = pending.withColumns(
        {"span": lit(0).cast("bigint"), "borrowed": lit(False)}
    )
    while True:
        pending = checkpoint(
            pending.select(*_SPAN_KEYS, "second", *COORDINATE_COLUMNS, "borrowed")
        )
        oversized_spans = (
            pending.groupBy(*_SPAN_KEYS)
            .count()
            .filter(col("count") > max(fixes_per_task, 2))
        )
        if oversized_spans.isEmpty():
            break
        oversized_spans = lookup_table(oversized_spans)
        ready_spans.append(pending.join(oversized_spans, _SPAN_KEYS, "left_anti"))
        pending = _split_at_max_deviation(
            pending.join(oversized_spans, _SPAN_KEYS, "left_semi"), tolerance_km
        )

    spans = reduce(DataFrame.unionByName, ready_spans, pending)
    simplified = map_sorted_groups(
        spans,
        _SPAN_KEYS,
        ["second"],
        partial(_simplify_spans, tolerance_km=tolerance_km),
        spans.schema,
    )
    return simplified.filter("NOT borrowed").select(
        "mmsi", event_time(), "segment_no", *COORDINATE_COLUMNS
    )
