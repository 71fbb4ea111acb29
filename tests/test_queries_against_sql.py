"""Compare each query that can be expressed in SQL with its reference SQL."""

import pytest

from tests.support import run_checked_query, assert_rows
from wakeline.plans import (
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    records,
    records_sql,
    storage,
    storage_sql,
    vessels,
    vessels_sql,
)

REFERENCE_SQL = {
    records.decode_weather_payloads: records_sql.WEATHER_MEASUREMENTS,
    records.pair_type24: records_sql.PAIRED_RECORDS,
    records.pair_type24_stream: records_sql.PAIRED_RECORDS,
    records.unpaired_type24_halves: records_sql.UNPAIRED_PARTS,
    records.expand_rule_enums: records_sql.EXPANDED_CODES,
    records.validate_records: records_sql.RECORD_VIOLATIONS,
    records.revalidate_rule_change: records_sql.RETAGGED_RECORDS,
    records.label_enum_codes: records_sql.CODE_LABELS,
    records.dedup_reports: records_sql.DEDUPLICATED_REPORTS,
    records.enrich_as_of: records_sql.EFFECTIVE_REGISTRY_ENTRIES,
    storage.write_hour_partitions: storage_sql.RECORD_PARTITIONS,
    storage.read_hour_range: storage_sql.HOURS_IN_RANGE,
    storage.archive_old_partitions: storage_sql.HOUR_TIERS,
    monitoring.throughput_windows_stream: monitoring_sql.THROUGHPUT_WINDOWS,
    monitoring.station_quality_scorecard: monitoring_sql.STATION_SCORECARD,
    monitoring.violation_rollup: monitoring_sql.VIOLATION_RATES,
    monitoring.feed_gap_detection: monitoring_sql.SILENT_HOURS,
    monitoring.provider_overlap: monitoring_sql.PROVIDER_PAIRS,
    monitoring.station_reception_range: monitoring_sql.RECEPTION_RANGES,
    monitoring.correct_station_clocks: monitoring_sql.CORRECTED_TIMES,
    monitoring.station_outage_impact: monitoring_sql.SOLE_COVERAGE,
    monitoring.watermark_delay_losses: monitoring_sql.LATE_RECORDS,
    vessels.imo_checksum_audit: vessels_sql.IMO_AUDIT,
    vessels.clean_fixes: vessels_sql.FIXES,
    vessels.vessel_static_history: vessels_sql.STATIC_VERSIONS,
    vessels.registry_mismatches: vessels_sql.REGISTRY_FINDINGS,
    vessels.latest_vessel_state_stream: vessels_sql.VESSEL_STATES,
    vessels.track_segments: vessels_sql.SEGMENTS,
    vessels.dark_gaps_stream: vessels_sql.DARK_GAPS,
    vessels.position_jumps: vessels_sql.JUMPS,
    vessels.resample_tracks: vessels_sql.GRID_POSITIONS,
    vessels.harbour_calls: vessels_sql.PORT_CALLS,
    vessels.voyage_legs: vessels_sql.LEGS,
    vessels.reported_eta_accuracy: vessels_sql.ARRIVAL_DELAYS,
    vessels.vessel_encounters: vessels_sql.ENCOUNTERS,
    vessels.traffic_density_grid: vessels_sql.DENSITY_GRID,
    vessels.fleet_daily_summary: vessels_sql.FLEET_DAYS,
    vessels.weather_hourly: vessels_sql.HOURLY_WEATHER,
    vessels.match_destinations: vessels_sql.DESTINATION_HARBOURS,
    vessels.harbour_occupancy: vessels_sql.HARBOUR_HOURS,
    vessels.harbour_waiting_times: vessels_sql.WAITING_TIMES,
    vessels.buoy_off_position_spells: vessels_sql.OFF_POSITION_INTERVALS,
    vessels.vessel_identity_consensus: vessels_sql.IDENTITY_VOTES,
    vessels.dark_gap_causes: vessels_sql.GAP_CAUSES,
    models.track_anomaly_scores: models_sql.ANOMALY_SCORES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, sql, query):
    expected = sql(REFERENCE_SQL[query])
    result_df = run_checked_query(query, spark, folder)
    assert_rows(result_df, expected)
    assert all(list(row) == result_df.columns for row in expected[:1])
