"""A history table of values per key: each row holds a value with the times it held from and until.

Each micro-batch closes the open row of every key it touches (at the arrival
of the key's first change in the batch) and adds the batch's new rows, each
closed by the next change of its key within the batch or left open. Like the
keyed table, keys are hashed into buckets and a batch rewrites only the buckets
it touches into a folder named after its batch id; a commit log names the
current folder of every bucket, so readers never see half a batch and a
replayed batch is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.sinks.fs import Files

DEFAULT_BUCKETS = 64
HISTORY_SCHEMA = "id bigint, name string, from_seq bigint, valid_from timestamp, valid_to timestamp"


@dataclass
class HistoryTable:
    spark: SparkSession
    root: str
    buckets: int = DEFAULT_BUCKETS

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.files = Files(self.spark)

    def _log_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}.json"

    def _latest(self) -> dict:
        names = sorted(n for n in self.files.list_names(f"{self.root}/_commits") if n.endswith(".json"))
        return self.files.read_json(f"{self.root}/_commits/{names[-1]}") if names else {"buckets": {}}

    def _read(self, versions: dict[str, str]) -> DataFrame:
        frames = [self.spark.read.schema(HISTORY_SCHEMA).parquet(p) for _, p in sorted(versions.items())]
        if not frames:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    def read(self) -> DataFrame:
        return self._read(self._latest()["buckets"])

    def merge(self, messages: DataFrame, batch_id: int) -> None:
        """Apply a batch of signed messages ``id, name, seq, weight, is_add, arrival_ts``."""
        if self.files.exists(self._log_path(batch_id)):
            return
        latest = self._latest()
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")
        msgs = messages.where(F.col("id").isNotNull()).withColumn("bucket", bucket).persist()
        touched = sorted(r[0] for r in msgs.select("bucket").distinct().collect())
        buckets = dict(latest["buckets"])
        if touched:
            w = Window.partitionBy("id").orderBy("seq", "weight")
            added = msgs.withColumn("valid_to", F.lead("arrival_ts").over(w)).where("is_add").select(
                "id", "name", F.col("seq").alias("from_seq"), F.col("arrival_ts").alias("valid_from"), "valid_to", "bucket"
            )
            first = msgs.groupBy("id").agg(F.min_by("arrival_ts", F.struct("seq", "weight")).alias("_close"),
                                           F.min("seq").alias("_first_seq"))
            current = self._read({b: p for b, p in latest["buckets"].items() if int(b) in touched}).withColumn("bucket", bucket)
            closed = current.join(first, "id", "left").select(
                "id", "name", "from_seq", "valid_from",
                F.when(F.col("valid_to").isNull() & (F.col("_first_seq") > F.col("from_seq")), F.col("_close"))
                .otherwise(F.col("valid_to")).alias("valid_to"),
                "bucket",
            )
            merged = closed.unionByName(added).dropDuplicates(["id", "from_seq"])
            out = f"{self.root}/_v{batch_id}"
            merged.repartition(len(touched), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(out)
            for b in touched:
                if self.files.exists(f"{out}/bucket={b}"):
                    buckets[str(b)] = f"{out}/bucket={b}"
        msgs.unpersist()
        self.files.write_json_atomic(self._log_path(batch_id), {"batch_id": batch_id, "buckets": buckets})
