"""Each query with a reference SQL file of the same name matches DuckDB's result for that SQL."""

import pytest

from racklake.catalog import all_queries
from racklake.crosscheck import SQL_FILES
from racklake.operators.joins import MAX_BROADCAST_BYTES_CONF
from tests.compare import assert_same_rows, run_reference_sql, collect_rows

QUERIES = {name: query for name, query in all_queries().items() if name in SQL_FILES}
WITH_GROWING_LOOKUPS = [
    "answer_anomaly_requests",
    "answer_latest_requests",
    "answer_stats_requests",
    "incident_clusters",
    "late_reading_audit",
    "mark_quality_status",
    "redundant_resends",
    "sink_lag",
    "source_delay_profile",
    "stream_alarm_transitions",
    "stream_baseline_scoring",
    "stream_heat_humidity_alerts",
    "zone_repair",
]


@pytest.mark.parametrize("name", WITH_GROWING_LOOKUPS)
def test_query_matches_reference_when_lookups_exceed_broadcast_limit(
    side_by_side, data_dirs, name
):
    def run_query(session, name):
        session.conf.set(MAX_BROADCAST_BYTES_CONF, 0)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        return collect_rows(QUERIES[name](session, data_dirs["awkward"]))

    assert_same_rows(
        side_by_side(run_query), run_reference_sql(data_dirs["awkward"], name)
    )
