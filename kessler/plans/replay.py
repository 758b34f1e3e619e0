"""Replay captured downloads as the six-hourly refresh takes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_HOUR, MICROS_PER_MINUTE
from kessler.plans import ingest, refresh
from kessler.session import scratch_path
from kessler.sources.tables import TableSet, read_stored

# Runs start at 00:17, 06:17, 12:17 and 18:17 UTC.
RUN_EVERY_HOURS = 6
RUN_MINUTE = 17


def run_start(at: Column | str) -> Column:
    """Start of the refresh run that takes a download fetched at ``at``."""
    micros = F.unix_micros(at)
    since = F.pmod(micros - F.lit(RUN_MINUTE * MICROS_PER_MINUTE), F.lit(RUN_EVERY_HOURS * MICROS_PER_HOUR))
    return F.timestamp_micros(micros - since)


def run_report(wh: refresh.Warehouse, snapshots: DataFrame) -> DataFrame:
    """One row per run: what became of its downloads, and the element sets it was first to bring.

    Read from the stored reports and rows of the warehouse; ``snapshots`` are the
    element sets known before the first run.
    """
    sets = read_stored(wh.spark, wh.bronze("gp") + "_report", ingest.REPORT_SCHEMA)
    catalogues = read_stored(wh.spark, wh.bronze("satcat") + "_report", ingest.CATALOGUE_REPORT_SCHEMA)
    none = F.lit(0).cast("long")
    downloads = sets.select("fetched_at", "outcome", F.col("rows_written").alias("sets"), none.alias("objects")).unionByName(
        catalogues.select("fetched_at", "outcome", none.alias("sets"), F.col("rows_written").alias("objects"))
    )
    runs = downloads.groupBy(run_start("fetched_at").alias("run_at")).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("written", "unchanged", "failed", "skipped")],
        F.sum("sets").alias("element_rows"),
        F.sum("objects").alias("catalogue_rows"),
    )
    key = ["norad_cat_id", "epoch"]
    rows = read_stored(wh.spark, wh.bronze("gp"), "norad_cat_id long, epoch timestamp, snapshot_at timestamp")
    new = rows.groupBy(*key).agg(F.min("snapshot_at").alias("first_at")).join(snapshots.select(*key), key, "left_anti")
    found = new.groupBy(run_start("first_at").alias("run_at")).agg(F.count("*").alias("found"))
    return runs.join(found, "run_at", "left").select(
        *runs.columns,
        F.coalesce("found", F.lit(0)).alias("new_element_sets"),
        (F.col("failed") > 0).alias("run_failed"),
    )


def replay(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Take in the downloads of all runs and report each run; replaying again stores nothing more.

    Good downloads are stored and every failed one is kept with its reason. The tables
    are refreshed once, from the rows of all runs, and come out as after the last one;
    nothing is published if a download or a check failed.
    """
    try:
        refresh.refresh(spark, tables_dir, root, fail_on_errors=True)
    except ingest.IngestFailed:
        pass  # raised once all is stored; the report names the runs that failed
    return run_report(refresh.Warehouse(spark, root), TableSet(spark, tables_dir).gp_snapshots)


def replay_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all captured downloads into a fresh warehouse under the shared checkpoint folder."""
    return replay(spark, tables_dir, scratch_path(spark, "warehouse"))
