"""SparkSession settings the jobs rely on.

All times are UTC: day windows, ``date_format`` partitions and epoch
conversions must agree. Adaptive execution re-plans joins from runtime sizes
(broadcasting only sides measured below the threshold) and splits skewed
shuffle partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A JSON object that repeats a key is still one object; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    app_name: str = "rillflow", master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or None.

    A folder named only in the session's settings is also installed on the
    context, so ``DataFrame.checkpoint`` uses it. ``fallback`` is used only when
    the setting is absent, as in local tests.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current and fallback:
        spark.conf.set("spark.checkpoint.dir", fallback)
        current = fallback
    if current and not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def job_folder(spark: SparkSession) -> str:
    """Shared folder for tables a job run writes: the checkpoint folder, else the warehouse."""
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the job folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{job_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
