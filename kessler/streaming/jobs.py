"""Structured Streaming forms of the warehouse refresh.

Each stream reads snapshot or payload files as they land, keeps its progress
in a checkpoint folder (so a restart processes each input file once), and
leaves a table that equals the batch build over all input seen:

* element sets and manoeuvre alerts use the stored table itself as state:
  each micro-batch merges into the epoch days it touches (``foreachBatch``);
* the latest catalogue keeps the newest row per object in the streaming
  state store and upserts the keys each micro-batch changes;
* the change log and the daily population keep each object's last row per
  day; a day counts once a later day's row has arrived, and again if rows of
  that day land late;
* payload ingest parses each micro-batch and skips payloads already written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_DAY, MICROS_PER_MINUTE
from kessler.functions.time import utc_date
from kessler.operators import catalogue, elements, marts
from kessler.plans import incremental
from kessler.schemas import CATALOGUE_FIELDS, TRACKED_FIELDS
from kessler.session import scratch_path
from kessler.sources import payloads
from kessler.sources.tables import path_exists, read_stored, stream_table, table_path
from kessler.sources.versions import TableStore, read_current, replace


# Manoeuvre pairs span at most three days (of minute boundaries).
ALERT_REACH_US = 3 * MICROS_PER_DAY + MICROS_PER_MINUTE


def _run(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- element sets


def run_element_sets_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge every element-set snapshot file into the stored element-set table."""
    stream = stream_table(spark, source, "gp_snapshots", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.upsert_element_rows(batch.sparkSession, table, batch)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def stream_element_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element sets maintained from the snapshot table read as a stream."""
    root = scratch_path(spark, "stream-element-sets")
    run_element_sets_stream(spark, table_path(tables_dir, "gp_snapshots"), f"{root}/table", f"{root}/checkpoint")
    return incremental.read_element_sets(spark, f"{root}/table")


# ------------------------------------------------------------- latest catalogue


def run_catalogue_latest_stream(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep each object's newest catalogue row in state; upsert changed objects per batch.

    Read the result with :func:`read_current`.
    """
    written: list[str] = []
    rest = [n for n, _ in CATALOGUE_FIELDS if n != "norad_cat_id"]
    stream = stream_table(spark, source, "satcat_snapshots", max_files)
    newest = stream.groupBy("norad_cat_id").agg(F.max(F.struct("snapshot_at", *rest)).alias("_r"))
    rows = newest.select(
        "norad_cat_id",
        *[F.col(f"_r.{c}").alias(c) for c in rest],
        F.col("_r.snapshot_at").alias("snapshot_at"),
        utc_date("_r.snapshot_at").alias("snapshot_date"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        stored = read_current(s, table)
        if stored is not None:
            merged = stored.join(batch.select("norad_cat_id"), "norad_cat_id", "left_anti").unionByName(batch)
        else:
            merged = batch
        replace(merged.select(*catalogue.LATEST_COLUMNS), table, written)

    _run(rows.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def stream_catalogue_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest catalogue rows maintained from the catalogue table read as a stream."""
    root = scratch_path(spark, "stream-catalogue-latest")
    run_catalogue_latest_stream(spark, table_path(tables_dir, "satcat_snapshots"), f"{root}/table", f"{root}/checkpoint")
    return read_current(spark, f"{root}/table").select(*catalogue.LATEST_COLUMNS)


# ------------------------------------------------------------------ change log


def _last_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each object's last row per UTC day. Taking the last of last rows gives the same, in any order."""
    return (
        rows.groupBy("norad_cat_id", utc_date("snapshot_at").alias("snapshot_date"))
        .agg(F.max(F.struct("snapshot_at", *columns)).alias("last"))
        .select("norad_cat_id", "snapshot_date", "last.*")
    )


def _merge_days(store: TableStore, batch: DataFrame, columns: list[str]) -> tuple[list[dt.date], dt.date | None]:
    """Merge a batch into the stored table ``days``: each object's last row per UTC day.

    Returns the closed days whose results may differ now, and the newest day, which is
    still open. Only the batch's own days are read and written. Rows without a time are
    left out.
    """
    fresh = _last_rows(batch.where(F.col("snapshot_at").isNotNull()), columns).checkpoint()
    touched = {r[0] for r in fresh.select("snapshot_date").distinct().collect()}
    open_before = {dt.date.fromisoformat(d) for d in store.parts("days")[-1:]}
    if not touched:
        return [], None
    if open_before:
        stored = store.read("days").where(F.col("snapshot_date").isin(list(touched)))
        fresh = _last_rows(stored.unionByName(fresh), columns)
    store.replace_parts("days", fresh, "snapshot_date")
    newest = max(touched | open_before)
    return sorted(d for d in touched | open_before if d < newest), newest


def run_catalogue_changes_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Close UTC days as later days arrive and keep the change log of closed days.

    Read the log with ``TableStore(spark, root).read("changes")``. Beside it the store keeps
    one row per object and day, not the catalogue rows themselves. The log is worked out
    again from the earliest day that a batch closes or adds to; what came before is known
    from the log. So days in order cost one day each, and a late day the days since then.
    Both tables change together, and merging a batch twice changes nothing, so a stop at
    any point does no harm.
    """
    stream = stream_table(spark, source, "satcat_snapshots", max_files)

    def close_days(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        changed, newest = _merge_days(store, batch, TRACKED_FIELDS)
        if newest is None:
            return
        if changed:
            day, first = F.col("snapshot_date"), changed[0]
            seed = None
            if store.exists("changes"):
                before = store.read("changes").where(day < F.lit(first))
                seed = before.groupBy("norad_cat_id").agg(F.max_by("attr_hash", "snapshot_date").alias("prev_hash"))
            since = store.read("days").where((day >= F.lit(first)) & (day < F.lit(newest)))
            log = catalogue.keep_changes(since.withColumn("attr_hash", catalogue.attr_hash(*TRACKED_FIELDS)), seed)
            again = [d for d in store.parts("days") if str(first) <= d]
            store.replace_parts("changes", log, "snapshot_date", emptied=again)
        store.commit()

    _run(stream.writeStream.foreachBatch(close_days), checkpoint)


def stream_catalogue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue change log kept from the catalogue table read as a stream."""
    root = scratch_path(spark, "stream-catalogue-changes")
    run_catalogue_changes_stream(spark, table_path(tables_dir, "satcat_snapshots"), root, f"{root}/checkpoint")
    return TableStore(spark, root).read("changes").select(*catalogue.CHANGE_COLUMNS)


# ------------------------------------------------------------------ population


def run_daily_population_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Count each UTC day's objects in orbit once a later day has arrived.

    Read the counts with ``TableStore(spark, root).read("population")``. A batch counts the
    days that it closes, and counts anew a closed day that it brings late rows for, from
    the stored last row per object and day; so days may land in any order.
    """
    stream = stream_table(spark, source, "satcat_snapshots", max_files)
    columns = ["object_type", "decay_date", "perigee_km", "apogee_km", "period_min"]

    def count_days(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        changed, newest = _merge_days(store, batch, columns)
        if newest is None:
            return
        if changed:
            days = store.read("days").where(F.col("snapshot_date").isin(changed))
            store.replace_parts("population", marts.build_orbit_population(days, newest), "snapshot_date", emptied=changed)
        store.commit()

    _run(stream.writeStream.foreachBatch(count_days), checkpoint)


def stream_daily_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily population appended by a stream as each UTC day closes."""
    root = scratch_path(spark, "stream-daily-population")
    run_daily_population_stream(spark, table_path(tables_dir, "satcat_snapshots"), root, f"{root}/checkpoint")
    return TableStore(spark, root).read("population").select("snapshot_date", "object_type", "orbit_regime", "objects")


# -------------------------------------------------------------- payload ingest


def run_payload_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Parse element-set downloads as they land; write bronze rows and quarantine rejects.

    Payloads already present in the bronze table are skipped, so a replayed
    micro-batch writes nothing twice.
    """
    bronze, quarantine = f"{root}/bronze", f"{root}/quarantine"
    stream = stream_table(spark, source, "payloads", max_files)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        gp = batch.where(F.col("source") == "gp")
        for kept in (bronze, quarantine):
            done = read_stored(s, kept, "payload_id long").distinct()
            gp = gp.join(done, "payload_id", "left_anti")
        parsed = payloads.parse_gp_payloads(gp).checkpoint()
        payloads.gp_rows(parsed).write.mode("append").partitionBy("snapshot_date").parquet(bronze)
        parsed.where(F.col("outcome") == "failed").select(
            "payload_id", "name", "fetched_at", "reason", F.lit(batch_id).alias("batch_id")
        ).write.mode("append").parquet(quarantine)

    _run(stream.writeStream.foreachBatch(ingest), checkpoint)


def stream_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze element-set rows written by a stream over the captured downloads."""
    root = scratch_path(spark, "stream-payloads")
    run_payload_stream(spark, table_path(tables_dir, "payloads"), root, f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/bronze").select(
        "payload_id", "record_index", "norad_cat_id", "epoch", "mean_motion", "source_group", "snapshot_at"
    )


# ------------------------------------------------------------ manoeuvre alerts


def _utc_day(micros: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(microseconds=micros)


def _alert_window(batch: DataFrame) -> tuple[int, int]:
    """Epochs (µs) whose alerts a batch can change: from its first new set to
    three days and a minute after its last (a pair further apart is no
    manoeuvre, so no older or later alert depends on the new sets)."""
    lo, hi = batch.agg(F.min(F.unix_micros("epoch")), F.max(F.unix_micros("epoch"))).first()
    return lo, hi + ALERT_REACH_US


def run_manoeuvre_alert_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the alert table equal to the manoeuvres of all element sets seen.

    Per micro-batch: merge the snapshots into the element sets; for the
    objects touched, recompute the manoeuvres whose later set lies in the
    batch's alert window, reading only the element-set days that window
    needs; log new alerts and retractions (a late set that splits a pair
    retracts that pair's alert) and replace those alerts. Read ``alerts`` with
    :func:`read_current`.
    """
    written: list[str] = []
    sets_path, alerts_path, log_path = f"{root}/sets", f"{root}/alerts", f"{root}/alert_log"
    stream = stream_table(spark, source, "gp_snapshots", max_files)

    def alert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.checkpoint()
        if incremental.upsert_element_rows(s, sets_path, batch) == 0:
            return
        lo, hi = _alert_window(batch)
        read_lo = lo - ALERT_REACH_US
        touched = batch.select("norad_cat_id").distinct()
        sets = (
            s.read.parquet(sets_path)
            .where(F.col(incremental.ELEMENT_PARTITION).between(_utc_day(read_lo), _utc_day(hi)))
            .where(F.unix_micros("epoch").between(read_lo, hi))
            .select(*elements.COLUMNS)
            .join(touched, "norad_cat_id", "left_semi")
        )
        in_window = F.unix_micros("epoch").between(lo, hi)
        fresh = elements.detect_manoeuvres(sets).where(in_window).checkpoint()
        flag = touched.withColumn("_touched", F.lit(True))
        alerts = read_current(s, alerts_path)
        if alerts is not None:
            stored = alerts.join(flag, "norad_cat_id", "left")
            hit = F.col("_touched").isNotNull() & in_window
            old = stored.where(hit).drop("_touched")
            kept = stored.where(~hit).drop("_touched")
        else:
            old = fresh.limit(0)
            kept = fresh.limit(0)
        logged = path_exists(s, log_path) and (
            s.read.parquet(log_path).where(F.col("batch_id") == batch_id).limit(1).count() > 0
        )
        if not logged:
            raised = fresh.exceptAll(old).withColumn("action", F.lit("alert"))
            retracted = old.exceptAll(fresh).withColumn("action", F.lit("retract"))
            raised.unionByName(retracted).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_path)
        replace(kept.select(*elements.MANOEUVRE_COLUMNS).unionByName(fresh), alerts_path, written)

    _run(stream.writeStream.foreachBatch(alert), checkpoint)


def stream_manoeuvre_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manoeuvre alerts raised by a stream over the snapshot table."""
    root = scratch_path(spark, "stream-manoeuvres")
    run_manoeuvre_alert_stream(spark, table_path(tables_dir, "gp_snapshots"), root, f"{root}/checkpoint")
    return read_current(spark, f"{root}/alerts").select(*elements.MANOEUVRE_COLUMNS)


# DuckDB statements of the streams' final results: the batch builds with the
# newest snapshot's UTC day still open.
STREAM_CHANGES_SQL = catalogue.changes_sql(catalogue.NEWEST_SNAPSHOT_DAY_SQL)
STREAM_POPULATION_SQL = marts.population_sql(catalogue.NEWEST_SNAPSHOT_DAY_SQL)
