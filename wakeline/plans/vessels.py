"""Queries on vessels: identity, tracks, harbours and traffic."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.analytics import (
    buoys,
    congestion,
    destinations,
    encounters,
    fixes,
    harbours,
    identity,
    punctuality,
    silences,
    simplify,
    tracks,
    traffic,
    untangle,
)
from wakeline.runtime import new_work_folder
from wakeline.sources.replay import staged
from wakeline.sources.tables import read_table
from wakeline.streaming.fleet import STATE_FIELDS, DarkGapJob, track_vessel_states
from wakeline.streaming.runner import run_batches

_REPORT_COLUMNS = (
    "seq",
    "ingest_ts",
    "message_id",
    "mmsi",
    "received_timestamp",
    "latitude",
    "longitude",
)


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ais_records")


def _read_fixes(spark: SparkSession, folder: str) -> DataFrame:
    return fixes.clean_fixes(_read_records(spark, folder))


def imo_checksum_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the check digit of each reported IMO number, and measure how widely the number is used.

    Returns one row per IMO number. A number reported by several MMSIs indicates a placeholder or a reflagged vessel.
    """
    return identity.audit_imo_numbers(_read_records(spark, folder))


def vessel_static_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history of each vessel's reported identity and voyage details as validity intervals (SCD Type 2).

    A new version starts whenever the IMO number, call sign, name, type, destination or draught changes.
    """
    return identity.build_static_history(_read_records(spark, folder))


def vessel_identity_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vessel's most frequently reported name, call sign, IMO number and ship type.

    A single report may be corrupt, so use these values for vessels missing from the registry. One row per vessel
    and field; low agreement suggests a renamed vessel or a shared MMSI.
    """
    return identity.compute_identity_consensus(_read_records(spark, folder))


def registry_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find vessels whose latest reported identity is missing from the registry or conflicts with it.

    Returns one row per vessel and finding, for registry maintainers to review. Comparisons ignore case and leading
    or trailing spaces.
    """
    return identity.find_registry_mismatches(
        _read_records(spark, folder), read_table(spark, folder, "vessel_registry")
    )


def vessel_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the MMSIs that belong to the same physical vessel, across reflagging and renaming.

    Returns one row per MMSI. MMSIs linked transitively by IMO number or call sign share a ``cluster_mmsi``.
    """
    return identity.cluster_identities(
        _read_records(spark, folder), read_table(spark, folder, "vessel_registry")
    )


def clean_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return one valid position fix per vessel and second.

    All track analytics build on these fixes. Reports without a valid MMSI, position or time are dropped, only the
    first of any duplicates is kept, and an unavailable speed or course becomes null.
    """
    return _read_fixes(spark, folder).select(
        "mmsi", fixes.event_time(), "seq", *fixes.COORDINATE_COLUMNS, "sog", "cog"
    )


def track_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the length and speed of each vessel's continuous track segments.

    Returns one row per segment. A 30-minute reporting gap starts a new segment.
    """
    return tracks.summarise_segments(_read_fixes(spark, folder))


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find physically impossible jumps between consecutive positions.

    Returns one row per step of over 2 km whose implied speed exceeds the maximum reportable speed. A jump suggests
    a faulty receiver, spoofing or a shared MMSI.
    """
    return tracks.find_jumps(_read_fixes(spark, folder))


def resample_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Resample all vessel tracks to aligned ten-minute intervals.

    Intended for traffic snapshots and replays. Positions are interpolated within a segment, never across a gap.
    """
    return tracks.resample(_read_fixes(spark, folder))


def simplify_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify tracks with a 100-metre tolerance.

    Intended for maps and long-term storage. Simplification is time-aware, so stops and speed changes are preserved.
    """
    return simplify.simplify(_read_fixes(spark, folder))


def split_shared_mmsi_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each fix to a physically plausible track, separating vessels that share an MMSI.

    A fix is assigned to the nearest recent track reachable without a jump. An outlier gets its own track.
    """
    return untangle.split_tracks(_read_fixes(spark, folder))


def latest_vessel_state_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all records and return the latest state of each vessel.

    One row per vessel, with its latest position and last reported name, type and destination.
    """
    work_dir = new_work_folder(spark, "fleet")
    records_df = _read_records(spark, folder).select(
        *_REPORT_COLUMNS, "sog", "cog", *STATE_FIELDS
    )
    with staged(records_df) as feed:
        return track_vessel_states(
            feed.stream(spark), f"{work_dir}/vessels", f"{work_dir}/checkpoint"
        ).read()


def dark_gaps_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all records, including late data, and return the remaining reporting gaps of two hours or more.

    One row per gap, with its start and end positions. Late-arriving satellite data shortens, splits or retracts
    the gap it falls in.
    """
    work_dir = new_work_folder(spark, "dark-gaps")
    job = DarkGapJob(spark, f"{work_dir}/gaps")
    with staged(_read_records(spark, folder).select(*_REPORT_COLUMNS)) as feed:
        run_batches(feed.stream(spark), job, f"{work_dir}/checkpoint")
    return job.gaps()


def dark_gap_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify reporting gaps by cause: vessel laid up, out of coverage, or transponder probably switched off.

    Returns one row per gap of two hours or more. Most are harmless; the cause identifies the few that need review.
    """
    return silences.classify_gaps(_read_fixes(spark, folder))


def harbour_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each vessel's port calls.

    Returns one row per continuous stay of at least ten minutes inside a harbour's boundary.
    """
    return harbours.detect_port_calls(
        _read_fixes(spark, folder), read_table(spark, folder, "harbours")
    )


def voyage_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Build harbour-to-harbour voyage legs with their duration and distance sailed.

    Returns one row per pair of consecutive calls at different harbours. A leg's longest reporting gap indicates
    how reliable its distance is.
    """
    return harbours.build_legs(
        _read_fixes(spark, folder), read_table(spark, folder, "harbours")
    )


def reported_eta_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each voyage leg's actual arrival time with its last reported ETA."""
    return punctuality.compute_arrival_delays(
        voyage_legs(spark, folder), _read_records(spark, folder)
    )


def harbour_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vessels in each harbour by hour.

    Returns one row per harbour and occupied hour, with the opening and peak counts. A vessel first or last observed
    in a harbour counts towards occupancy, but that observation is not treated as an arrival or departure.
    """
    return congestion.compute_hourly_occupancy(
        harbour_calls(spark, folder),
        _read_fixes(spark, folder),
        _read_records(spark, folder),
    )


def harbour_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how long arriving vessels are stationary outside each harbour, a standard congestion metric.

    Returns one row per harbour and arrival date, aggregated over all port calls regardless of origin.
    """
    approach_fixes_df = harbours.select_approach_fixes(
        _read_fixes(spark, folder), read_table(spark, folder, "harbours")
    )
    return congestion.compute_waiting_times(approach_fixes_df)


def harbour_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank harbours by their importance in the graph of voyage legs.

    ``score`` is the PageRank, so a harbour scores higher if its vessels come from highly ranked harbours.
    """
    return harbours.rank_by_page_rank(
        voyage_legs(spark, folder), read_table(spark, folder, "harbours")
    )


def match_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match free-text destinations to harbours.

    Returns one row per distinct text, matched by harbour code or by name within an edit distance of two.
    """
    return destinations.match_destinations(
        _read_records(spark, folder), read_table(spark, folder, "harbours")
    )


def vessel_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of moving vessels that came within 500 metres of each other, per day.

    The two fixes must also be at most one minute apart. The search finds every such contact, anywhere on the globe.
    """
    return encounters.find_encounters(_read_fixes(spark, folder))


def traffic_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic density at three zoom levels.

    Returns one row per level and non-empty grid cell, with its fix count, distinct vessel count and mean speed.
    """
    return traffic.build_density_grid(_read_fixes(spark, folder))


def anchorage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Detect anchorages by clustering stationary fixes outside harbours.

    Returns one row per cluster of adjacent grid cells, each about 900 m high with at least five stationary fixes.
    """
    return traffic.detect_anchorages(
        _read_fixes(spark, folder), read_table(spark, folder, "harbours")
    )


def fleet_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate active vessels, distance and time under way by day, operator and ship class.

    Each fix is attributed to the operator listed in the registry as of the fix's timestamp.
    """
    return traffic.summarise_fleet_days(
        _read_fixes(spark, folder), read_table(spark, folder, "vessel_registry")
    )


def weather_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate broadcast weather reports into hourly observations.

    Returns one row per transmitter and hour, with wind, temperature, waves and pressure. Duplicates count once.
    """
    return traffic.aggregate_hourly_weather(_read_records(spark, folder))


def buoy_off_position_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods when buoys and beacons reported being off position, with their drift distance."""
    return buoys.find_off_position_periods(_read_records(spark, folder))
