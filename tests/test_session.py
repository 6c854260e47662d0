"""The checkpoint folder comes from the session's settings; job folders sit under it."""

from rillflow.session import DEFAULT_CONF, checkpoint_dir, job_folder


def test_checkpoint_folder_is_read_from_the_session(spark):
    named = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == named
    assert spark.sparkContext.getCheckpointDir() is not None
    assert job_folder(spark) == named


def test_library_sessions_run_in_utc_with_adaptive_execution():
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
