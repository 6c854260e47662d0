"""Every query with a DuckDB statement of its result must agree with it."""

import pytest

from rillflow.plans import enrich, feeds, ingest, orders, streams, three_way, users, visits, window_job
from tests.helpers import assert_same, data_dir, duck, rows_of_duck, rows_of_spark

CASES = [
    (users.user_signed_changes, users.USER_SIGNED_CHANGES_SQL),
    (users.user_snapshot, users.USER_SNAPSHOT_SQL),
    (users.user_snapshot_as_of, users.USER_SNAPSHOT_AS_OF_SQL),
    (users.mirror_user_table, users.MIRROR_USER_TABLE_SQL),
    (users.change_feed_rejects, users.CHANGE_FEED_REJECTS_SQL),
    (users.dedupe_redelivered_changes, users.DEDUPED_CHANGES_SQL),
    (users.daily_change_counts, users.DAILY_CHANGE_COUNTS_SQL),
    (users.user_name_validity, users.USER_NAME_VALIDITY_SQL),
    (users.change_delivery_delay, users.CHANGE_DELIVERY_DELAY_SQL),
    (feeds.dedupe_replayed_records, feeds.DEDUPED_RECORDS_SQL),
    (feeds.kafka_partition_summary, feeds.KAFKA_PARTITION_SUMMARY_SQL),
    (feeds.decode_behavior_records, feeds.DECODED_BEHAVIOR_SQL),
    (feeds.behavior_rejects, feeds.BEHAVIOR_REJECTS_SQL),
    (feeds.decode_order_feed, feeds.DECODED_ORDERS_SQL),
    (feeds.order_feed_rejects, feeds.ORDER_FEED_REJECTS_SQL),
    (feeds.parse_order_csv, feeds.PARSED_ORDERS_SQL),
    (feeds.encode_orders_to_kafka, feeds.ENCODED_ORDERS_SQL),
    (feeds.order_csv_rejects, feeds.ORDER_CSV_REJECTS_SQL),
    (feeds.parse_fact_lines, feeds.PARSED_FACTS_SQL),
    (feeds.parse_link_lines, feeds.PARSED_LINKS_SQL),
    (feeds.parse_timed_lines, feeds.PARSED_TIMED_SQL),
    (feeds.socket_line_rejects, feeds.SOCKET_LINE_REJECTS_SQL),
    (feeds.tokenize_word_lines, feeds.TOKENS_SQL),
    (feeds.latest_order_names, feeds.LATEST_ORDER_NAMES_SQL),
    (feeds.orphan_links, feeds.ORPHAN_LINKS_SQL),
    (feeds.behavior_field_profile, feeds.BEHAVIOR_FIELD_PROFILE_SQL),
    (ingest.ingest_hourly_partitions, ingest.INGEST_ROWS_SQL),
    (ingest.partition_commit_status, ingest.PARTITION_COMMIT_STATUS_SQL),
    (ingest.hourly_action_counts, ingest.HOURLY_ACTION_COUNTS_SQL),
    (ingest.upsert_latest_id_by_name, ingest.UPSERT_LATEST_ID_BY_NAME_SQL),
    (ingest.behavior_late_records, ingest.BEHAVIOR_LATE_RECORDS_SQL),
    (ingest.late_rows_per_hour, ingest.LATE_ROWS_PER_HOUR_SQL),
    (window_job.order_window_aggregates, window_job.ORDER_WINDOW_AGGREGATES_SQL),
    (window_job.order_window_lists, window_job.ORDER_WINDOW_LISTS_SQL),
    (window_job.late_orders_dropped, window_job.LATE_ORDERS_DROPPED_SQL),
    (window_job.window_orders_route, window_job.WINDOW_ORDERS_ROUTE_SQL),
    (streams.running_word_count, streams.RUNNING_WORD_COUNT_SQL),
    (streams.word_totals, streams.WORD_TOTALS_SQL),
    (streams.processing_time_deadlines, streams.PROCESSING_TIME_DEADLINES_SQL),
    (streams.running_count_ttl, streams.RUNNING_COUNT_TTL_SQL),
    (streams.timed_lateness_audit, streams.TIMED_LATENESS_AUDIT_SQL),
    (streams.timed_lateness_prev_max, streams.TIMED_LATENESS_PREV_MAX_SQL),
    (streams.two_stream_watermark, streams.TWO_STREAM_WATERMARK_SQL),
    (streams.event_time_deadlines, streams.EVENT_TIME_DEADLINES_SQL),
    (enrich.enrich_window_join_day, enrich.ENRICH_WINDOW_JOIN_DAY_SQL),
    (enrich.cogroup_user_facts_day, enrich.COGROUP_USER_FACTS_DAY_SQL),
    (enrich.global_key_join, enrich.GLOBAL_KEY_JOIN_SQL),
    (enrich.actions_with_user_name, enrich.ACTIONS_WITH_USER_NAME_SQL),
    (three_way.three_way_join_net, three_way.THREE_WAY_JOIN_NET_SQL),
    (three_way.three_way_join_as_of, three_way.THREE_WAY_JOIN_AS_OF_SQL),
    (three_way.interval_join_hour, three_way.INTERVAL_JOIN_HOUR_SQL),
    (three_way.three_way_change_stream, three_way.THREE_WAY_CHANGE_STREAM_SQL),
    (ingest.partition_commit_events, ingest.PARTITION_COMMIT_EVENTS_SQL),
    (streams.count_match, streams.COUNT_MATCH_SQL),
    (streams.count_match_deadline_summary, streams.COUNT_MATCH_DEADLINE_SUMMARY_SQL),
    (streams.match_rate_by_hour, streams.MATCH_RATE_BY_HOUR_SQL),
    (streams.time_match, streams.TIME_MATCH_SQL),
    (enrich.enrich_first_arrival, enrich.ENRICH_FIRST_ARRIVAL_SQL),
    (streams.time_match_live_state, streams.TIME_MATCH_LIVE_STATE_SQL),
    (visits.user_sessions, visits.USER_SESSIONS_SQL),
    (visits.abandoned_carts, visits.ABANDONED_CARTS_SQL),
    (visits.user_retention, visits.USER_RETENTION_SQL),
    (orders.top_goods_sliding, orders.TOP_GOODS_SQL),
    (orders.order_wide_table, orders.ORDER_WIDE_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, scale, query, sql):
    tables = data_dir(scale)
    assert_same(rows_of_spark(query(spark, tables)), rows_of_duck(duck(tables), sql))
