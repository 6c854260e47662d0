"""An hour-partitioned table with staged writes, compaction and watermark commits.

Layout under the table root::

    _staging/batch=<id>/dt=<day>/tim=<hour>/   rows as they arrive, never read by readers
    _commits/<id>.json                           commit log: watermark and published partitions
    _versions/c<id>-<attempt>/dt=<day>/tim=<hour>/   compacted versions written by batch <id> (+ _SUCCESS)

Readers go through the catalog, which lists only published partitions, each
pointing at one version directory. Publishing writes the new version's files
first, then moves the catalog entry, then writes the success marker, so a
reader sees the old or the new files of a partition, never both or neither. A Kafka dump
may repeat a record; copies always fall into the same hour, so compaction
keeps one row per ``(topic, partition, offset)`` and repeats never reach the
table. Every step of a micro-batch is keyed by its batch id, which makes a
replayed batch harmless; each attempt writes its versions to a folder of its own,
so a replay never touches files that readers already see.
"""

from __future__ import annotations

import datetime as dt_
import itertools
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sinks.fs import Files

# Compaction target per file: 128 KB.
DEFAULT_TARGET_FILE_BYTES = 128 * 1024
ROW_COLUMNS = ["name", "id"]
PARTITION_COLUMNS = ["dt", "tim"]
# So many offsets in a row go to one file when an hour is split: neighbours compress well together.
NEIGHBOURS = 256
# Record identity kept in the data files (not part of the table schema) for de-duplication.
RECORD_COLUMNS = ["_topic", "_partition", "_offset"]


def hour_start_micros(part: str) -> int:
    """Epoch microseconds of the start of partition ``"yyyy-MM-dd/HH"`` (UTC)."""
    start = dt_.datetime.strptime(part, "%Y-%m-%d/%H").replace(tzinfo=dt_.timezone.utc)
    return int(start.timestamp()) * 1_000_000


@dataclass
class HourlyTable:
    spark: SparkSession
    table: str
    root: str
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.files = Files(self.spark)

    # --- catalog ----------------------------------------------------------------------------

    def create_if_missing(self) -> None:
        """Create the catalog table partitioned by ``dt, tim``; an existing table is kept."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (name STRING, id INT, dt STRING, tim STRING) "
            f"USING parquet PARTITIONED BY (dt, tim) LOCATION '{self.root}'"
        )
        self.recover()

    def recover(self) -> None:
        """Re-register every published partition from the commit log (after a catalog loss)."""
        log = self._latest_log()
        if log and log["published"]:
            self._register(log["published"], self._in_catalog())

    def _in_catalog(self) -> set[str]:
        """Partitions the catalog lists, among them those of an attempt that was never logged."""
        return {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()}

    @staticmethod
    def _spec(part: str) -> str:
        dt, tim = part.split("/")
        return f"PARTITION (dt='{dt}', tim='{tim}')"

    def _register(self, versions: dict[str, str], known: set[str]) -> None:
        """Point each partition at its version: one statement adds all new partitions,
        and partitions already in the catalog move to their new location."""
        new = {p: v for p, v in versions.items() if f"dt={p.split('/')[0]}/tim={p.split('/')[1]}" not in known}
        if new:
            specs = " ".join(f"{self._spec(p)} LOCATION '{v}'" for p, v in new.items())
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {specs}")
        for p, v in versions.items():
            if p not in new:
                self.spark.sql(f"ALTER TABLE {self.table} {self._spec(p)} SET LOCATION '{v}'")

    def read(self) -> DataFrame:
        """The published rows, as readers see them."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    # --- commit log -------------------------------------------------------------------------

    def _log_path(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}.json"

    def _latest_log(self) -> dict | None:
        names = sorted(n for n in self.files.list_names(f"{self.root}/_commits") if n.endswith(".json"))
        return self.files.read_json(f"{self.root}/_commits/{names[-1]}") if names else None

    def is_done(self, batch_id: int) -> bool:
        return self.files.exists(self._log_path(batch_id))

    # --- writing ----------------------------------------------------------------------------

    def stage(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch's rows on arrival, partitioned by hour, under its batch id."""
        rows.select(*ROW_COLUMNS, *RECORD_COLUMNS, *PARTITION_COLUMNS).write.mode("overwrite").partitionBy(
            *PARTITION_COLUMNS
        ).parquet(f"{self.root}/_staging/batch={batch_id}")

    def _staged_partitions(self, batch_id: int) -> list[tuple[str, str]]:
        base = f"{self.root}/_staging/batch={batch_id}"
        out = []
        for d in self.files.list_names(base):
            if d.startswith("dt="):
                for t in self.files.list_names(f"{base}/{d}"):
                    if t.startswith("tim="):
                        out.append((d[3:], t[4:]))
        return out

    def publish(
        self, ready: dict[str, list[int]], previous: dict[str, str], batch_id: int, register: bool = True
    ) -> dict[str, str]:
        """Compact partitions (the old version plus the listed staged batches) and publish them.

        ``ready`` maps ``"dt/tim"`` to staged batch ids not yet folded in. Each
        partition is rewritten into about ``ceil(bytes / target)`` files. With
        ``register`` the catalog entry then moves to the new version. Returns the
        new version directory of each partition.
        """
        if not ready:
            return {}
        # Inputs grouped by the root they live under, so each root is read once.
        by_root: dict[str, list[str]] = {}
        counts = {}
        for part, batches in ready.items():
            dt, tim = part.split("/")
            leaves = [(f"{self.root}/_staging/batch={b}", f"dt={dt}/tim={tim}") for b in batches]
            if part in previous:
                leaf = f"dt={dt}/tim={tim}"
                leaves.append((previous[part][: -len(leaf) - 1], leaf))
            size = 0
            for root, leaf in leaves:
                by_root.setdefault(root, []).append(f"{root}/{leaf}")
                size += self.files.total_bytes(f"{root}/{leaf}")
            counts[part] = max(1, math.ceil(size / self.target_file_bytes))
        schema = "name string, id int, _topic string, _partition int, _offset bigint, dt string, tim string"
        frames = [
            self.spark.read.schema(schema).option("basePath", root).parquet(*leaves)
            for root, leaves in sorted(by_root.items())
        ]
        rows = frames[0]
        for df in frames[1:]:
            rows = rows.unionByName(df)
        rows = rows.dropDuplicates(["dt", "tim", *RECORD_COLUMNS])
        # Files are numbered through all partitions and dealt out in turn, so those of one partition never
        # meet in a task, which would merge them, while a task writes many small ones.
        starts = dict(zip(counts, itertools.accumulate(counts.values(), initial=0)))
        numbers = F.create_map(*(x for p, n in counts.items() for x in (F.lit(p), F.array(F.lit(starts[p]), F.lit(n)))))
        own = numbers[F.concat_ws("/", "dt", "tim")]
        run = F.floor(F.col("_offset") / NEIGHBOURS)
        file = own[0] + F.pmod(F.xxhash64("_topic", "_partition", run), own[1])
        tasks = max(max(counts.values()), min(sum(counts.values()), 4 * self.spark.sparkContext.defaultParallelism))
        out = f"{self.root}/_versions/c{batch_id}-{uuid.uuid4().hex[:12]}"
        (
            rows.repartitionById(tasks, F.pmod(file, F.lit(tasks)).cast("int"))
            .sortWithinPartitions(*PARTITION_COLUMNS, *RECORD_COLUMNS)
            .write.mode("overwrite")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(out)
        )
        published = {}
        for part in ready:
            dt, tim = part.split("/")
            version = f"{out}/dt={dt}/tim={tim}"
            self.files.mkdirs(version)
            published[part] = version
        if register:
            # Catalog first, then the success marker in each partition. A failure in
            # between leaves the batch unlogged, so its replay registers and marks again.
            self._register(published, self._in_catalog())
        for version in published.values():
            self.files.touch(f"{version}/_SUCCESS")
        return published

    def write_batch(
        self,
        rows: DataFrame,
        batch_id: int,
        watermark_delay_seconds: int = 2,
        commit_delay_seconds: int = 3600,
    ) -> dict:
        """Process one micro-batch: stage, advance the watermark, publish ready hours, log.

        ``rows`` carries ``name, id, dt, tim, rowtime`` and the record identity
        ``topic, partition, offset``. Returns the batch's commit-log entry.
        """
        if self.is_done(batch_id):
            return self.files.read_json(self._log_path(batch_id))
        prev = self._latest_log() or {"watermark_us": None, "published": {}, "pending": {}, "batch_id": -1}
        staged_rows = rows.select(
            "name",
            "id",
            "dt",
            "tim",
            F.col("topic").alias("_topic"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
        )
        self.stage(staged_rows, batch_id)
        latest = rows.select(F.unix_micros(F.max("rowtime"))).first()[0]
        wm = prev["watermark_us"]
        if latest is not None:
            cand = latest - watermark_delay_seconds * 1_000_000
            wm = cand if wm is None else max(wm, cand)
        pending = {k: list(v) for k, v in prev["pending"].items()}
        for dt, tim in self._staged_partitions(batch_id):
            pending.setdefault(f"{dt}/{tim}", []).append(batch_id)
        ready = {}
        for part, batches in pending.items():
            if wm is not None and wm > hour_start_micros(part) + commit_delay_seconds * 1_000_000:
                ready[part] = batches
        published = dict(prev["published"])
        new_versions = self.publish(ready, published, batch_id)
        published.update(new_versions)
        entry = {
            "batch_id": batch_id,
            "watermark_us": wm,
            "published": published,
            "pending": {k: v for k, v in pending.items() if k not in ready},
            "committed_now": sorted(ready),
        }
        self.files.write_json_atomic(self._log_path(batch_id), entry)
        return entry

    def compact_pending(self, batch_id: int) -> dict[str, str]:
        """Compact every pending partition without publishing it; returns the version directories."""
        log = self._latest_log()
        if not log or not log["pending"]:
            return {}
        return self.publish(log["pending"], log["published"], batch_id, register=False)

    def commit_history(self) -> list[dict]:
        """All commit-log entries in batch order."""
        names = sorted(n for n in self.files.list_names(f"{self.root}/_commits") if n.endswith(".json"))
        return [self.files.read_json(f"{self.root}/_commits/{n}") for n in names]
