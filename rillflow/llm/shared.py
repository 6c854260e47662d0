"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import job_folder

# So many ids fit in every executor (about 80 MB).
MOST_IDS = 2_000_000
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables written so far by the steps of the innermost ``result_of``.
_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started within remove their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared job folder and read it back.

    This cuts the lineage, so that a lost executor costs only the steps after
    it, and it hides the partitioning of an aggregate: a join on the result
    shuffles both sides, which lets adaptive execution split a hot key.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark)}/{name}-{uuid.uuid4().hex}"
    with shuffles_removed(spark):
        df.write.parquet(path)
    made = _steps.get()
    if made is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def result_of(steps: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the table that ``steps`` returns, then remove those that ``written`` made on the way to it."""
    made: list[str] = []
    outer = _steps.set(made)
    try:
        last = steps()
    finally:
        _steps.reset(outer)
    found = written(last, name)
    spark = found.sparkSession
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return found


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``doc_id`` is in ``ids``, or with ``left_anti`` the others.

    Rows with texts are far larger than ids, so up to ``MOST_IDS`` ids are sent to
    the rows, whatever the session's limit for that; with more, both are shuffled.
    """
    ids = written(ids.select("doc_id").distinct(), "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_IDS else ids, "doc_id", how)
