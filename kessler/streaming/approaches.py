"""Alerts for predicted close approaches, kept from screening results as they land.

The stream keeps one row per encounter instead of the predictions. Encounters are merged
like intervals of time, which gives the same in any order and changes nothing when a batch
comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_SECOND, utc_date
from kessler.operators.trends import SAME_ENCOUNTER_S
from kessler.session import scratch_path
from kessler.sources.tables import stream_table, table_path
from kessler.sources.versions import TableStore

ALERT_KM = 1.0
PAIR = ["norad_a", "norad_b"]
ALERT = [*PAIR, "alerted_at"]


def as_encounters(predictions: DataFrame, alert_km: float = ALERT_KM) -> DataFrame:
    """Each prediction as an encounter of its own, to be merged with others."""
    close = F.when(F.col("miss_km") < alert_km, F.struct("screened_at", "miss_km"))
    return predictions.select(
        *PAIR,
        F.col("tca").alias("first_tca"),
        F.col("tca").alias("last_tca"),
        close.alias("alert"),
        F.struct("screened_at", "tca", "miss_km").alias("latest"),
    )


def merge_encounters(encounters: DataFrame, same_encounter_s: int = SAME_ENCOUNTER_S) -> DataFrame:
    """Join a pair's encounters that lie at most ``same_encounter_s`` apart."""
    by_time = Window.partitionBy(*PAIR).orderBy("first_tca", "last_tca")
    reached = F.max("last_tca").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("first_tca") - F.unix_micros(reached) > same_encounter_s * MICROS_PER_SECOND
    return (
        encounters.withColumn("starts", F.coalesce(apart.cast("int"), F.lit(1)))
        .withColumn("encounter", F.sum("starts").over(by_time))
        .groupBy(*PAIR, "encounter")
        .agg(
            F.min("first_tca").alias("first_tca"),
            F.max("last_tca").alias("last_tca"),
            F.min("alert").alias("alert"),
            F.max("latest").alias("latest"),
        )
        .drop("encounter")
    )


def approach_alerts(encounters: DataFrame, runs: DataFrame, alert_km: float = ALERT_KM) -> DataFrame:
    """One row per encounter that was ever predicted closer than ``alert_km``.

    It is cleared if its latest prediction is no longer so close, or if a later run, made
    before the encounter, doesn't predict it any more.
    """
    # One row per run, four a day: small enough to order in one task.
    runs = runs.select(F.col("screened_at").alias("latest_run"))
    runs = runs.withColumn("next_run", F.lead("latest_run").over(Window.orderBy("latest_run")))
    close = (F.col("latest.miss_km") < alert_km) & ~F.coalesce(F.col("next_run") < F.col("latest.tca"), F.lit(False))
    return (
        encounters.where(F.col("alert").isNotNull())
        .withColumn("latest_run", F.col("latest.screened_at"))
        .join(runs, "latest_run")
        .select(
            *PAIR,
            F.col("alert.screened_at").alias("alerted_at"),
            F.col("alert.miss_km").alias("alert_miss_km"),
            "latest_run",
            F.col("latest.tca").alias("tca"),
            F.col("latest.miss_km").alias("miss_km"),
            F.when(close, "open").otherwise("cleared").alias("status"),
        )
    )


def alert_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell operators: alerts ``raised``, ``cleared`` or ``reopened``, and those ``merged`` into an earlier one."""
    old = before.select(*ALERT, F.col("status").alias("old_status"))
    event = (
        F.when(F.col("old_status").isNull(), F.when(F.col("status") == "open", "raised").otherwise("raised and cleared"))
        .when(F.col("status").isNull(), "merged")
        .when(F.col("status") == "cleared", "cleared")
        .otherwise("reopened")
    )
    changed = ~F.col("status").eqNullSafe(F.col("old_status"))
    return after.join(old, ALERT, "full").where(changed).select(*ALERT, "tca", "miss_km", event.alias("event"))


def run_approach_alert_stream(spark: SparkSession, source: str, root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep encounters, screening runs and alert events under ``root`` in a :class:`TableStore`.

    A batch reads and writes only encounters that end after its earliest run or prediction:
    no other can be joined, cleared or reopened by it. Its events are stored together with
    the encounters, so each is given once, also after a stop. Rows may land in any order
    and repeatedly.
    """
    stream = stream_table(spark, source, "screening_history", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().checkpoint()
        margin = F.expr(f"INTERVAL {SAME_ENCOUNTER_S} SECONDS")
        since = batch.agg(F.least(F.min("tca") - margin, F.min("screened_at"))).first()[0]
        if since is None:
            return
        store = TableStore(batch.sparkSession, root)
        fresh, runs = as_encounters(batch), batch.select("screened_at").distinct()
        if store.exists("encounters"):
            stored, old_runs = store.read("encounters"), store.read("runs")
            # Days are replaced as a whole, so their other encounters are read as well.
            days = stored.where(F.col("last_tca") >= F.lit(since)).select("day").distinct()
            days = {r[0] for r in days.collect()} | {r[0] for r in batch.select(utc_date("tca")).distinct().collect()}
            old = stored.where(F.col("day").isin(list(days))).drop("day")
            runs = old_runs.union(runs).distinct()
        else:
            old, old_runs, days = fresh.limit(0), runs.limit(0), set()
        merged = merge_encounters(old.unionByName(fresh)).checkpoint()
        events = alert_events(approach_alerts(old, old_runs), approach_alerts(merged, runs))
        store.replace_parts("events", events.withColumn("batch_id", F.lit(batch_id)), "batch_id")
        store.replace_parts("encounters", merged.withColumn("day", utc_date("first_tca")), "day", emptied=days)
        store.write("runs", runs)
        store.commit()

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand after the last batch."""
    store = TableStore(spark, root)
    return approach_alerts(store.read("encounters"), store.read("runs"))


def stream_approach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for encounters under 1 km, from the kept screening results read as a stream."""
    root = scratch_path(spark, "stream-approach-alerts")
    run_approach_alert_stream(spark, table_path(tables_dir, "screening_history"), root, f"{root}/checkpoint")
    return read_alerts(spark, root)


APPROACH_ALERTS_SQL = """
WITH predictions AS (SELECT DISTINCT norad_a, norad_b, screened_at, tca, miss_km FROM screening_history),
gaps AS (
  SELECT *, coalesce(epoch_us(tca) - lag(epoch_us(tca)) OVER w > 600000000, true) AS starts
  FROM predictions WINDOW w AS (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at)
),
encounters AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at) AS encounter FROM gaps
),
alerts AS (
  SELECT norad_a, norad_b, min(screened_at) FILTER (miss_km < 1) AS alerted_at,
    arg_min(miss_km, screened_at) FILTER (miss_km < 1) AS alert_miss_km, max(screened_at) AS latest_run,
    arg_max(e.tca, screened_at) AS last_tca, arg_max(e.miss_km, screened_at) AS last_miss
  FROM encounters e GROUP BY norad_a, norad_b, encounter HAVING count(*) FILTER (miss_km < 1) > 0
)
SELECT norad_a, norad_b, alerted_at, alert_miss_km, latest_run, last_tca AS tca, last_miss AS miss_km,
  CASE WHEN last_miss < 1 AND NOT EXISTS (SELECT 1 FROM predictions p WHERE p.screened_at > latest_run AND p.screened_at < last_tca)
    THEN 'open' ELSE 'cleared' END AS status
FROM alerts
"""
