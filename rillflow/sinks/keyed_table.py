"""An external table kept by keyed upserts and deletes, one merge per micro-batch.

The table is a set of hash buckets of the key; a micro-batch rewrites only the
buckets it touches, into a version folder named after its batch id, and then
records the new bucket versions in a commit log. Readers take, for every
bucket, the version named in the latest log entry, so they never see a
half-applied batch.

Each row keeps the ordering key of the write that set it, and a delete leaves
a tombstone with its ordering key. A write applies only if it is newer than
what the row holds, so a change delivered twice, a replayed batch or a batch
holding older records than an earlier one never moves a key backwards: the
table always equals "last write wins" over everything merged so far.

Layout under the root::

    _commits/<id>.json                 bucket -> version folder, after batch <id>
    _v<id>/bucket=<k>/                 rows of bucket k as rewritten by batch <id>
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.sinks.fs import Files

DEFAULT_BUCKETS = 64


@dataclass
class KeyedTable:
    spark: SparkSession
    root: str
    key: str
    columns: list[str]
    schema: str
    """DDL of ``key`` plus ``columns`` plus the ordering columns, in that order."""
    order: list[str] = field(default_factory=list)
    buckets: int = DEFAULT_BUCKETS

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.files = Files(self.spark)

    def _log_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}.json"

    def _latest(self) -> dict:
        names = sorted(n for n in self.files.list_names(f"{self.root}/_commits") if n.endswith(".json"))
        if not names:
            return {"batch_id": -1, "buckets": {}}
        return self.files.read_json(f"{self.root}/_commits/{names[-1]}")

    def _stored_schema(self) -> str:
        return f"{self.schema}, _deleted boolean"

    def _read_buckets(self, versions: dict[str, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self._stored_schema() + ", bucket int")
        frames = [
            self.spark.read.schema(self._stored_schema()).parquet(path).withColumn("bucket", F.lit(int(b)))
            for b, path in sorted(versions.items())
        ]
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    def read(self) -> DataFrame:
        """Current rows: ``key`` plus ``columns``, deleted keys left out."""
        stored = self._read_buckets(self._latest()["buckets"])
        return stored.where(~F.col("_deleted")).select(self.key, *self.columns)

    def merge(self, changes: DataFrame, batch_id: int, is_add: str | None = None) -> None:
        """Apply one batch: per key the newest change by ``order`` decides.

        ``changes`` has ``key``, ``columns`` and ``order``; with ``is_add`` a false
        value deletes the key. A batch id already merged is skipped.
        """
        if self.files.exists(self._log_path(batch_id)):
            return
        latest = self._latest()
        adds = F.col(is_add) if is_add else F.lit(True)
        order_key = F.struct(*self.order)
        newest = (
            changes.select(self.key, *self.columns, *self.order, (~adds).alias("_deleted"))
            .groupBy(self.key)
            .agg(F.max_by(F.struct(*self.columns, *self.order, "_deleted"), order_key).alias("_w"))
            .select(self.key, "_w.*")
            .withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
        ).persist()
        touched = sorted(r[0] for r in newest.select("bucket").distinct().collect())
        if touched:
            current = self._read_buckets({b: p for b, p in latest["buckets"].items() if int(b) in touched})
            both = current.select(*newest.columns, F.lit(0).alias("_src")).unionByName(
                newest.select(*newest.columns, F.lit(1).alias("_src"))
            )
            # Keep, per key, the newer of the stored row and the batch's change.
            w = Window.partitionBy(self.key).orderBy(*[F.col(c).desc() for c in self.order], F.col("_src").desc())
            merged = both.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank", "_src")
            out = f"{self.root}/_v{batch_id}"
            merged.repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(out)
            buckets = dict(latest["buckets"])
            for b in touched:
                path = f"{out}/bucket={b}"
                if self.files.exists(path):
                    buckets[str(b)] = path
        else:
            buckets = dict(latest["buckets"])
        newest.unpersist()
        self.files.write_json_atomic(self._log_path(batch_id), {"batch_id": batch_id, "buckets": buckets})
