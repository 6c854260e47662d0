"""The command-line runner lists every query and runs one."""

import os

from rillflow import cli
from tests.helpers import data_dir


def test_cli_lists_the_job_queries():
    names = cli.available()
    for q in ("ingest_hourly_partitions", "three_way_join_net", "enrich_first_arrival", "count_match",
              "time_match", "window_orders_route", "user_snapshot"):
        assert q in names


def test_cli_runs_a_query(spark, scratch_dir):
    out = os.path.join(scratch_dir, "snapshot")
    assert cli.main(["run", "user_snapshot", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
