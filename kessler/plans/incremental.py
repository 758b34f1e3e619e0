"""Incremental maintenance of stored warehouse tables on plain Parquet.

Each stored table has a high-water mark taken from its own contents (the
newest ``last_seen_at``, ``snapshot_at`` or ``snapshot_date``). A run reads only
input past that mark (with a matching ``snapshot_date`` bound, so Parquet
partition pruning skips older days) and changes only what that input touches:

* element sets are partitioned by UTC epoch day; a run rewrites only the days
  holding keys it saw, by dynamic partition overwrite;
* the change log and the population table are partitioned by
  ``snapshot_date`` and gain new day partitions; re-running a day replaces it;
* the latest catalogue is one row per object and is rewritten to a new folder.

New contents are checkpointed before they are written, so no job reads a
partition while replacing it, and a rerun with no new input writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.functions.time import utc_date, utc_timestamp_literal
from kessler.operators import catalogue, elements, marts
from kessler.session import scratch_path
from kessler.sources.tables import TableSet, path_exists

EPOCH_ALL = "1970-01-01 00:00:00"
DEFAULT_CUTOFF = "2026-10-21 00:00:00"
DEFAULT_SPLIT_DAY = dt.date(2026, 10, 21)
DEFAULT_HIGH_WATER = "2026-10-28 00:00:00"
ELEMENT_PARTITION = "epoch_date"
DOWNLOAD = ["source_group", "snapshot_at"]


def _overwrite_partitions(df: DataFrame, path: str, partition: str, whole: bool = False) -> None:
    """Replace the partitions that ``df`` has rows for, or the whole table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(partition)
        .option("compression", "zstd")
        .parquet(path)
    )


# ------------------------------------------------------------------ element sets


def write_element_sets(element_sets: DataFrame, path: str, whole: bool = False) -> None:
    """Store element sets partitioned by UTC epoch day."""
    _overwrite_partitions(element_sets.withColumn(ELEMENT_PARTITION, utc_date("epoch")), path, ELEMENT_PARTITION, whole)


def read_element_sets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*elements.COLUMNS)


def new_snapshots(gp_snapshots: DataFrame, high_water) -> DataFrame:
    """Snapshot rows strictly after ``high_water`` (a timestamp column; null means all)."""
    h = F.coalesce(high_water, utc_timestamp_literal(EPOCH_ALL))
    return gp_snapshots.where(F.col("snapshot_at") > h).where(F.col("snapshot_date") >= utc_date(h))


def merge_element_batch(stored: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Merged rows of every (object, epoch) key seen in ``batch_rows``.

    The stored rows of those keys (a semi join) and the new sightings are
    folded by the same aggregate that builds the table, so the result equals
    a full rebuild for those keys.
    """
    batch = elements.sightings(batch_rows)
    keys = batch.select(*elements.KEY).distinct()
    prior = stored.join(keys, elements.KEY, "left_semi").select(
        *elements.KEY, *elements.ATTRIBUTES, "source_group", "first_seen_at", "last_seen_at"
    )
    return elements.merge_sightings(prior.unionByName(batch))


def merged_element_days(stored_days: DataFrame | None, batch_rows: DataFrame) -> tuple[int, DataFrame | None]:
    """Merge snapshot rows into stored element sets: the keys merged, and the new contents of their epoch days.

    ``stored_days`` has :data:`ELEMENT_PARTITION`. Only the epoch days holding touched keys
    are read (partition pruning on the few touched days).
    """
    batch_rows = batch_rows.checkpoint()
    days = [r[0] for r in batch_rows.select(utc_date("epoch").alias("d")).distinct().collect()]
    if not days:
        return 0, None
    if stored_days is not None:
        stored_days = stored_days.where(F.col(ELEMENT_PARTITION).isin(days))
        stored = stored_days.select(*elements.COLUMNS)
    else:
        stored = batch_rows.sparkSession.createDataFrame([], elements.build_element_sets(batch_rows).schema)
    merged = merge_element_batch(stored, batch_rows).withColumn(ELEMENT_PARTITION, utc_date("epoch"))
    merged = merged.checkpoint()
    n = merged.count()
    if stored_days is None:
        return n, merged
    kept = stored_days.join(merged.select(*elements.KEY), elements.KEY, "left_anti")
    return n, kept.select(*elements.COLUMNS, ELEMENT_PARTITION).unionByName(merged).checkpoint()


def upsert_element_rows(spark: SparkSession, path: str, batch_rows: DataFrame) -> int:
    """Merge snapshot rows into the element sets stored at ``path``; returns the keys merged.

    Only touched epoch days are rewritten; a missing table is created.
    """
    n, days = merged_element_days(spark.read.parquet(path) if path_exists(spark, path) else None, batch_rows)
    if n:
        _overwrite_partitions(days, path, ELEMENT_PARTITION)
    return n


def unseen_snapshots(element_sets: DataFrame, gp_snapshots: DataFrame) -> DataFrame:
    """Snapshot rows after the newest sighting in ``element_sets``."""
    high = element_sets.agg(F.max("last_seen_at")).first()[0]
    return new_snapshots(gp_snapshots, F.lit(high).cast("timestamp"))


def refresh_element_sets(spark: SparkSession, path: str, gp_snapshots: DataFrame) -> int:
    """Upsert the stored element sets from snapshots after its newest sighting."""
    return upsert_element_rows(spark, path, unseen_snapshots(spark.read.parquet(path), gp_snapshots))


def merge_element_sets(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Element sets built from snapshots before ``cutoff``, then refreshed with the rest."""
    gp = TableSet(spark, tables_dir).gp_snapshots
    path = scratch_path(spark, "element-sets")
    c = utc_timestamp_literal(cutoff)
    write_element_sets(elements.build_element_sets(gp.where(F.col("snapshot_at") < c)), path)
    refresh_element_sets(spark, path, gp)
    return read_element_sets(spark, path)


# -------------------------------------------------------------- latest catalogue


def refresh_catalogue_latest(stored: DataFrame, satcat: DataFrame) -> DataFrame:
    """Upsert stored latest rows from catalogue rows after the stored newest snapshot."""
    h = F.coalesce(stored.agg(F.max("snapshot_at")).scalar(), utc_timestamp_literal(EPOCH_ALL))
    batch = satcat.where((F.col("snapshot_at") > h) & (F.col("snapshot_date") >= utc_date(h)))
    return catalogue.upsert_latest(stored, batch)


def upsert_catalogue_latest(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Latest catalogue stored from rows before ``cutoff``, then upserted with the rest."""
    satcat = TableSet(spark, tables_dir).satcat_snapshots
    first = scratch_path(spark, "catalogue-latest")
    c = utc_timestamp_literal(cutoff)
    catalogue.build_catalogue_latest(satcat.where(F.col("snapshot_at") < c)).write.parquet(first)
    second = scratch_path(spark, "catalogue-latest")
    refresh_catalogue_latest(spark.read.parquet(first), satcat).write.parquet(second)
    return spark.read.parquet(second).select(*catalogue.LATEST_COLUMNS)


# ------------------------------------------------------------------ change log


def refresh_catalogue_changes(spark: SparkSession, path: str, satcat: DataFrame, today) -> int:
    """Append the change rows of newly completed days; returns the rows added."""
    stored = spark.read.parquet(path).select(*catalogue.CHANGE_COLUMNS)
    new = catalogue.append_changes(stored, satcat, today).checkpoint()
    n = new.count()
    if n:
        _overwrite_partitions(new, path, "snapshot_date")
    return n


def append_catalogue_changes(
    spark: SparkSession, tables_dir: str, split_day=DEFAULT_SPLIT_DAY, today=catalogue.DEFAULT_TODAY
) -> DataFrame:
    """Change log stored up to ``split_day``, then extended to ``today``."""
    satcat = TableSet(spark, tables_dir).satcat_snapshots
    path = scratch_path(spark, "catalogue-changes")
    _overwrite_partitions(catalogue.build_catalogue_changes(satcat, split_day), path, "snapshot_date")
    refresh_catalogue_changes(spark, path, satcat, today)
    return spark.read.parquet(path).select(*catalogue.CHANGE_COLUMNS)


# ------------------------------------------------------------------ population


def refresh_orbit_population(spark: SparkSession, path: str, satcat: DataFrame, today) -> int:
    stored = spark.read.parquet(path)
    new = marts.population_new_days(stored, satcat, today).checkpoint()
    n = new.count()
    if n:
        _overwrite_partitions(new, path, "snapshot_date")
    return n


def append_orbit_population(
    spark: SparkSession, tables_dir: str, split_day=DEFAULT_SPLIT_DAY, today=catalogue.DEFAULT_TODAY
) -> DataFrame:
    """Population stored up to ``split_day``, then extended to ``today``."""
    satcat = TableSet(spark, tables_dir).satcat_snapshots
    path = scratch_path(spark, "orbit-population")
    _overwrite_partitions(marts.build_orbit_population(satcat, split_day), path, "snapshot_date")
    refresh_orbit_population(spark, path, satcat, today)
    return spark.read.parquet(path).select("snapshot_date", "object_type", "orbit_regime", "objects")


# ------------------------------------------------------------------ late rows


def split_late(gp_snapshots: DataFrame, high_water: F.Column) -> tuple[DataFrame, DataFrame]:
    """``(accepted, late)``: rows after the high-water mark, and rows at or before it."""
    late = F.col("snapshot_at") <= high_water
    return gp_snapshots.where(~late), gp_snapshots.where(late)


def downloads(gp_snapshots: DataFrame) -> DataFrame:
    """``(source_group, snapshot_at)`` of every download that has rows."""
    return gp_snapshots.select(*DOWNLOAD).distinct()


def late_snapshots(gp_snapshots: DataFrame, taken: DataFrame, high_water: F.Column) -> tuple[DataFrame, DataFrame]:
    """Snapshot rows that landed too late, and the downloads taken in now.

    ``taken`` has the downloads that earlier runs took in. A row is late if its download
    isn't among them, though it is no newer than the high-water mark; such rows wait for a
    full refresh. Two columns tell which downloads there are; only late ones are read whole.
    """
    accepted, before = split_late(gp_snapshots, high_water)
    missed = downloads(before).join(taken, DOWNLOAD, "left_anti")
    late = before.join(missed, DOWNLOAD, "left_semi").select(gp_snapshots.columns)
    return late, taken.union(downloads(accepted))


def split_late_snapshots(spark: SparkSession, tables_dir: str, high_water: str = DEFAULT_HIGH_WATER) -> DataFrame:
    """Every snapshot row flagged late (at or before the mark) or accepted."""
    gp = TableSet(spark, tables_dir).gp_snapshots
    h = utc_timestamp_literal(high_water)
    return gp.select(
        "norad_cat_id", "source_group", "snapshot_at", "epoch", (F.col("snapshot_at") <= h).alias("late")
    )


def split_late_sql(high_water: str = DEFAULT_HIGH_WATER) -> str:
    """DuckDB statement of the late-row split."""
    return f"""
SELECT norad_cat_id, source_group, snapshot_at, epoch, snapshot_at <= TIMESTAMPTZ '{high_water}+00' AS late
FROM gp_snapshots
"""


SPLIT_LATE_SQL = split_late_sql()
