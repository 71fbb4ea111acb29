"""Split position fixes into plausible tracks, separating outliers and vessels that share an MMSI.

Each fix is assigned to the nearest active track that can reach it without a position jump, or starts a new
track. The assignment depends on all earlier fixes, but no task receives a vessel's full history. Instead,
each time block (one day by default) is processed independently, assuming that it inherits only the track of
the preceding fix. Blocks with an incorrect initial state are reprocessed with the tracks still active at the
end of the previous block, until the states converge. The per-block tracklets (the ``piece`` column) are then
linked into tracks.
"""

from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, expr, lit, posexplode, struct

from wakeline.analytics.fixes import COORDINATE_COLUMNS, event_time
from wakeline.analytics.tracks import is_jump
from wakeline.functions.clock import DAY, HOUR, period_number
from wakeline.functions.geo import array_distance_km
from wakeline.operators.graphs import connected_components
from wakeline.operators.groups import map_sorted_groups
from wakeline.operators.timeline import assign_run_numbers
from wakeline.runtime import checkpoint
from wakeline.schemas import get_column_types, to_ddl

TRACK_TIMEOUT_SECONDS = 6 * HOUR
BLOCK_SECONDS = DAY

_BLOCK_KEYS = ["mmsi", "block"]
_TRACKLET_KEYS = [*_BLOCK_KEYS, "attempt", "piece"]
_FIX_COLUMNS = ["second", "seq", *COORDINATE_COLUMNS]
_ROUNDING_TOLERANCE_KM = 0.001


def _assign_tracks(
    times: np.ndarray, lat: np.ndarray, lon: np.ndarray, num_inherited: int, memory: int
) -> list[int]:
    """Return, for each row in a block, the index of the first row of its track.

    The first ``num_inherited`` rows are the endpoints of tracks inherited from the previous block.
    ``memory`` is the track inactivity timeout in seconds.

    ``clearance_km`` is a lower bound on the distance to every other track's endpoint. While a step is less
    than half this bound, the fix stays on the current track and those distances need not be recomputed.
    """
    in_block = slice(num_inherited, None)
    km = array_distance_km(
        lat[in_block][:-1], lon[in_block][:-1], lat[in_block][1:], lon[in_block][1:]
    )
    seconds = np.diff(times[in_block])
    steps_km = [
        np.inf,
        *np.where(is_jump(km, seconds) | (seconds >= memory), np.inf, km).tolist(),
    ]
    track_ids = list(range(num_inherited))
    start_rows = np.arange(num_inherited)
    end_rows = np.arange(num_inherited)
    current_track, clearance_km = 0, 0.0
    for row, step_km in enumerate(steps_km, num_inherited):
        if 2 * step_km + _ROUNDING_TOLERANCE_KM < clearance_km:
            clearance_km -= step_km
        else:
            is_active = times[row] - times[end_rows] < memory
            start_rows = start_rows[is_active]
            end_rows = end_rows[is_active]
            distances_km = array_distance_km(
                lat[end_rows], lon[end_rows], lat[row], lon[row]
            )
            reachable = np.flatnonzero(
                ~is_jump(distances_km, times[row] - times[end_rows])
            )
            if len(reachable):
                current_track = reachable[distances_km[reachable].argmin()]
                distances_km[current_track] = np.inf
            else:
                current_track = len(end_rows)
                start_rows = np.append(start_rows, row)
                end_rows = np.append(end_rows, row)
            clearance_km = float(distances_km.min(initial=np.inf))
        end_rows[current_track] = row
        track_ids.append(start_rows.item(current_track))
    return track_ids


def _assign_tracks_in_blocks(
    blocks: pa.RecordBatch, starts: np.ndarray, memory: int
) -> pa.RecordBatch:
    columns = [blocks[name].to_numpy() for name in ("second", *COORDINATE_COLUMNS)]
    is_inherited = ~blocks["is_own"].to_numpy(zero_copy_only=False)
    tracklet_ids = []
    for start, end in pairwise([*np.flatnonzero(starts), len(starts)]):
        tracklet_ids += _assign_tracks(
            *(values[start:end] for values in columns),
            int(is_inherited[start:end].sum()),
            memory,
        )
    return blocks.append_column("piece", pa.array(tracklet_ids, pa.int32()))


def _run_tracking_pass(
    fixes: DataFrame, initial_states: DataFrame, memory: int
) -> DataFrame:
    """Assign each block's fixes to tracklets, starting from its ``ends`` in ``initial_states``, oldest track first."""
    block_fixes = fixes.select(
        *_BLOCK_KEYS, *_FIX_COLUMNS, lit(True).alias("is_own"), lit(0).alias("age_rank")
    )
    inherited_ends = initial_states.select(*_BLOCK_KEYS, posexplode("ends")).select(
        *_BLOCK_KEYS, "col.*", lit(False), "pos"
    )
    rows = block_fixes.union(inherited_ends)
    schema = to_ddl(get_column_types(rows) | {"piece": "int"})
    assign_tracks = partial(_assign_tracks_in_blocks, memory=memory)
    return map_sorted_groups(
        rows, _BLOCK_KEYS, ["is_own", "age_rank", "second"], assign_tracks, schema
    )


def _summarise_tracklets(assigned_fixes: DataFrame) -> DataFrame:
    fix = struct(*_FIX_COLUMNS)
    return assigned_fixes.groupBy(*_TRACKLET_KEYS).agg(
        F.min(fix).alias("first"),
        F.max(fix).alias("last"),
        count_if("is_own").alias("fixes"),
        bool_or(~col("is_own")).alias("inherited"),
    )


def _correct_initial_states(
    tracklets: DataFrame, block_seconds: int, memory: int
) -> DataFrame:
    """Return the corrected inherited ``ends`` for blocks processed with an incorrect initial state."""
    active_tracklets = tracklets.filter(
        f"(block + 1) * {block_seconds} - last.second < {memory}"
    )
    assumed = tracklets.selectExpr(
        *_BLOCK_KEYS,
        "piece",
        "IF(inherited, first, NULL) AS assumed",
        "true AS has_fixes",
    )
    actual = active_tracklets.selectExpr(
        "mmsi", "block + 1 AS block", "piece", "last AS ends"
    )
    sorted_endpoint_aggs = (
        expr(
            f"sort_array(collect_list(struct(piece, {name})) FILTER (WHERE {name} IS NOT NULL)).{name} AS {name}"
        )
        for name in ("assumed", "ends")
    )
    comparison = assumed.unionByName(actual, allowMissingColumns=True).groupBy(
        *_BLOCK_KEYS
    )
    comparison = comparison.agg(
        *sorted_endpoint_aggs, bool_or("has_fixes").alias("has_fixes")
    )
    return comparison.filter("has_fixes AND assumed != ends").select(
        *_BLOCK_KEYS, "ends"
    )


def _number_tracks(tracklets: DataFrame) -> DataFrame:
    """Link tracklets into tracks and return the track number and track fix count for each tracklet.

    Tracklets are linked by a shared fix: an inherited tracklet starts with its predecessor's last fix.
    """
    components = connected_components(
        tracklets.selectExpr("first.seq AS source", "last.seq AS target")
    )
    linked_tracklets = checkpoint(
        tracklets.join(components, col("first.seq") == col("node"))
    )
    tracks = linked_tracklets.groupBy("mmsi", "component").agg(
        F.min("first.second").alias("second"), F.sum("fixes").alias("track_fix_count")
    )
    numbered_tracks = assign_run_numbers(
        tracks, lambda previous, current: lit(True), "track_no"
    )
    return linked_tracklets.join(numbered_tracks, ["mmsi", "component"]).select(
        *_TRACKLET_KEYS, "track_no", "track_fix_count"
    )


def split_tracks(
    fixes: DataFrame,
    memory_seconds: int = TRACK_TIMEOUT_SECONDS,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return each fix's ``track_no``, numbered per MMSI by start time, and that track's fix count."""
    block_seconds = max(block_seconds, memory_seconds)
    block_fixes = checkpoint(
        fixes.select(
            "mmsi",
            period_number(col("second"), block_seconds).alias("block"),
            *_FIX_COLUMNS,
        )
    )
    last_fixes = block_fixes.groupBy(*_BLOCK_KEYS).agg(
        F.max(struct(*_FIX_COLUMNS)).alias("last")
    )
    initial_states = (
        last_fixes.filter(
            f"(block + 1) * {block_seconds} - last.second < {memory_seconds}"
        )
        .selectExpr("mmsi", "block + 1 AS block", "array(last) AS ends")
        .join(last_fixes, _BLOCK_KEYS, "left_semi")
    )

    pass_results = []
    tracklets = None
    pending_fixes = block_fixes
    for attempt in count():
        pass_results.append(
            checkpoint(
                _run_tracking_pass(
                    pending_fixes, initial_states, memory_seconds
                ).withColumn("attempt", lit(attempt))
            )
        )
        updated_tracklets = _summarise_tracklets(pass_results[-1])
        if tracklets is not None:
            updated_tracklets = updated_tracklets.unionByName(
                tracklets.join(initial_states, _BLOCK_KEYS, "left_anti")
            )
        tracklets = checkpoint(updated_tracklets)
        initial_states = checkpoint(
            _correct_initial_states(tracklets, block_seconds, memory_seconds)
        )
        if initial_states.isEmpty():
            break
        pending_fixes = block_fixes.join(initial_states, _BLOCK_KEYS, "left_semi")

    assigned_fixes = reduce(DataFrame.unionByName, pass_results).filter("is_own")
    return assigned_fixes.join(_number_tracks(tracklets), _TRACKLET_KEYS).select(
        "mmsi", event_time(), "track_no", "track_fix_count"
    )
