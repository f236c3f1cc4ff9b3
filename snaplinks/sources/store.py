"""An append-only output store keyed by snapshot, with a commit manifest.

Plain Parquet folders are not transactional and this library never deletes files,
so loads are versioned instead of overwritten:

* ``<path>/rows/<target>/`` holds output rows, partitioned by insert_time, each row
  tagged with the ``load_id`` of the load that wrote it;
* ``<path>/manifest/`` holds one row per (url, insert_time, target, load_id), written
  only after that load's rows are fully written.

Readers see, per snapshot and target, only the rows of the latest committed load.
A load that dies before its manifest row is invisible, a reload of a snapshot
replaces its earlier rows at the moment its manifest row lands, and every other
snapshot is untouched.  ``load_once`` skips snapshots already committed, so a rerun
loads nothing twice; ``refresh`` loads again only snapshots whose source rows changed.

``<path>/files/<target>/`` notes which source files the last refresh had seen.  While they
stay the same, a refresh reads none of their rows.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAP = ["url", "insert_time"]
MANIFEST_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("insert_time", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("source", T.StringType()),
])


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet folder exists and has data files."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_partitioned(spark: SparkSession, path: str, partition_cols=("insert_time",)) -> DataFrame:
    """Read a folder partitioned by snapshot keys, keeping the keys as strings."""
    inferred = spark.read.parquet(path).schema
    fields = [
        T.StructField(f.name, T.StringType() if f.name in partition_cols else f.dataType, f.nullable) for f in inferred
    ]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def same_values(columns: dict[str, str]) -> Column:
    """A join condition: the named pairs of columns are equal, null being equal to null."""
    pairs = [F.col(a).eqNullSafe(F.col(b)) for a, b in columns.items()]
    return functools.reduce(Column.__and__, pairs)


def of_snapshots(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The rows of the listed (url, insert_time)."""
    keys = snapshots.select(F.col("url").alias("_url"), F.col("insert_time").alias("_time")).distinct()
    return rows.join(keys, same_values({"url": "_url", "insert_time": "_time"}), "left_semi")


def source_versions(rows: DataFrame, *config: DataFrame) -> DataFrame:
    """Each snapshot of some source rows with a digest of them and of the config tables.

    The digest (column ``source``) ignores row order and changes with any value.
    """

    def digest(df: DataFrame) -> Column:
        total = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
        return F.concat_ws("-", F.count(F.lit(1)), total).alias("source")

    settings = "/".join(c.agg(digest(c)).first()["source"] for c in config)
    versions = rows.groupBy(*SNAP).agg(digest(rows))
    return versions.withColumn("source", F.concat_ws("/", "source", F.lit(settings)))


def source_files(spark: SparkSession, *paths: str) -> DataFrame:
    """The files of some tables: path, modified and length; their content is not read."""
    listed = [spark.read.format("binaryFile").load(p).select("path", F.col("modificationTime").alias("modified"), "length") for p in paths]
    return functools.reduce(DataFrame.unionAll, listed)


class SnapshotStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _rows_path(self, target: str) -> str:
        return os.path.join(self.path, "rows", target)

    @property
    def _manifest_path(self) -> str:
        return os.path.join(self.path, "manifest")

    def manifest(self) -> DataFrame:
        if not _exists(self.spark, self._manifest_path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self._manifest_path)

    def committed(self, target: str) -> DataFrame:
        """The latest committed load per snapshot of one target."""
        m = self.manifest().where(F.col("target") == target)
        return m.groupBy(*SNAP).agg(F.max(F.struct("loaded_at", "load_id", "source")).alias("m")).select(
            *SNAP, F.col("m.load_id").alias("load_id"), F.col("m.source").alias("source")
        )

    def current(self, target: str, schema: T.StructType | None = None) -> DataFrame:
        """Visible rows of a target: those of each snapshot's latest committed load.

        An empty insert_time reads back as null, as folder names cannot tell the two apart.
        """
        from pyspark.errors import AnalysisException

        p = self._rows_path(target)
        try:
            rows = read_partitioned(self.spark, p)
        except AnalysisException:  # no files yet
            if schema is None:
                raise FileNotFoundError(p) from None
            return self.spark.createDataFrame([], schema)
        latest = self.committed(target).select(
            F.col("url").alias("_url"), F.nullif("insert_time", F.lit("")).alias("_time"), F.col("load_id").alias("_load")
        )
        out = rows.join(latest, same_values({"url": "_url", "insert_time": "_time", "load_id": "_load"}), "left_semi").drop("load_id")
        cols = [c for c in (schema.fieldNames() if schema else out.columns)]
        return out.select(*cols)

    def load(self, outputs: dict[str, DataFrame], snapshots: DataFrame) -> str:
        """Write every target's rows for the given snapshots, then commit them.

        ``snapshots`` lists the (url, insert_time) being loaded; a snapshot with no rows
        in a target is still committed for it, so its older rows are hidden.  Every attempt
        gets its own load id, so rows of one that stopped halfway are never seen.  A column
        ``source`` of the snapshots is kept with the commit.
        """
        load_id = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        source = F.col("source") if "source" in snapshots.columns else F.lit(None).cast("string")
        manifests = []
        from snaplinks.session import materialize

        keys = materialize(snapshots.select(*SNAP, source.alias("source"), F.lit(0).cast("long").alias("n")).distinct())
        for target, df in outputs.items():
            rows = materialize(of_snapshots(df, keys).withColumn("load_id", F.lit(load_id)))
            # Rebalancing brings an hour's rows together, so that it gets few files.
            hours = rows.hint("rebalance", "insert_time")
            hours.write.mode("append").partitionBy("insert_time").parquet(self._rows_path(target))
            counts = rows.groupBy(*SNAP).agg(F.max(F.lit(None).cast("string")).alias("source"), F.count(F.lit(1)).alias("n"))
            # Counting by union keeps snapshots without rows and those with a null key.
            totals = keys.unionByName(counts).groupBy(*SNAP).agg(F.sum("n").alias("n_rows"), F.max("source").alias("source"))
            manifests.append(
                totals.select(
                    *SNAP, F.lit(target).alias("target"), F.lit(load_id).alias("load_id"),
                    F.lit(now).cast("timestamp").alias("loaded_at"), "n_rows", "source",
                )
            )
        m = manifests[0]
        for x in manifests[1:]:
            m = m.unionByName(x)
        m.write.mode("append").parquet(self._manifest_path)
        return load_id

    def missing(self, snapshots: DataFrame, target: str) -> DataFrame:
        """The snapshots that no load has committed for a target yet."""
        return snapshots.select(*SNAP).distinct().join(self.committed(target).select(*SNAP), SNAP, "left_anti")

    def load_once(self, outputs: dict[str, DataFrame], snapshots: DataFrame, guard_target: str) -> str | None:
        """Load only snapshots not yet committed for ``guard_target``; None when none is new."""
        new = self.missing(snapshots, guard_target)
        if new.limit(1).count() == 0:
            return None
        return self.load(outputs, new)

    def refresh(
        self, make: Callable[[DataFrame], dict[str, DataFrame]], versions: Callable[[], DataFrame], guard_target: str, tables: list[str]
    ) -> None:
        """Load the snapshots that are new or whose source rows changed since their last load.

        tables: paths of the source tables.  If a file of theirs is new, changed or gone,
        ``versions`` is called for url, insert_time and source (see ``source_versions``).
        ``make`` gets the snapshots to load and returns the outputs; without any it is not
        called.  Files are noted after the load, so one that stopped halfway is repeated.
        """
        seen = os.path.join(self.path, "files", guard_target)
        digest = F.sum(F.xxhash64("path", "modified", "length").cast("decimal(20,0)"))
        files = source_files(self.spark, *tables).agg(F.count(F.lit(1)), digest).first()
        if _exists(self.spark, seen) and self.spark.read.parquet(seen).orderBy(F.desc("noted_at")).first()[:2] == tuple(files):
            return
        self._refresh_rows(make, versions(), guard_target)
        noted = self.spark.createDataFrame([tuple(files)], "n long, digest decimal(30,0)").withColumn("noted_at", F.current_timestamp())
        noted.coalesce(1).write.mode("append").parquet(seen)

    def _refresh_rows(self, make: Callable[[DataFrame], dict[str, DataFrame]], versions: DataFrame, guard_target: str) -> None:
        from snaplinks.session import materialize

        done = self.committed(guard_target).select(F.col("url").alias("_url"), F.col("insert_time").alias("_time"), F.col("source").alias("_source"))
        same = same_values({"url": "_url", "insert_time": "_time", "source": "_source"})
        new = materialize(versions.join(done, same, "left_anti"))
        if not new.isEmpty():
            self.load(make(new), new)

    def counts(self) -> DataFrame:
        """Rows stored per snapshot and target, from each snapshot's latest committed load."""
        m = self.manifest()
        w = Window.partitionBy(*SNAP, "target").orderBy(F.col("loaded_at").desc(), F.col("load_id").desc())
        return m.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*SNAP, "target", "n_rows")
