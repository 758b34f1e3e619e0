"""How predictions of an encounter change between screening runs, and who moved because of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_SECOND, utc_date
from kessler.operators import elements

SAME_ENCOUNTER_S = 600


def encounters(predictions: DataFrame, same_encounter_s: int = SAME_ENCOUNTER_S) -> DataFrame:
    """Distinct ``predictions`` with ``encounter``, numbered from 1 within each pair by predicted time."""
    by_time = Window.partitionBy("norad_a", "norad_b").orderBy("tca", "screened_at")
    apart = F.unix_micros("tca") - F.lag(F.unix_micros("tca")).over(by_time)
    starts = F.coalesce((apart > same_encounter_s * MICROS_PER_SECOND).cast("int"), F.lit(1))
    return predictions.withColumn("starts", starts).withColumn("encounter", F.sum("starts").over(by_time)).drop("starts")


def conjunction_trend(history: DataFrame, same_encounter_s: int = SAME_ENCOUNTER_S) -> DataFrame:
    """Each prediction with its change since the last run that predicted the same encounter.

    A pair's predictions belong to one encounter while neighbours in predicted time lie
    at most ``same_encounter_s`` apart. ``runs_since_previous`` is 1 for successive runs.
    Repeated rows count once.
    """
    rows = history.select("norad_a", "norad_b", "screened_at", "tca", "miss_km").distinct()
    # One row per run, four a day: small enough to number in one task.
    runs = rows.select("screened_at").distinct().withColumn("run", F.row_number().over(Window.orderBy("screened_at")))
    numbered = encounters(rows.join(runs, "screened_at"), same_encounter_s)
    by_run = Window.partitionBy("norad_a", "norad_b", "encounter").orderBy("run")

    def since(column) -> F.Column:
        return column - F.lag(column).over(by_run)

    return numbered.select(
        "norad_a",
        "norad_b",
        "encounter",
        "screened_at",
        "tca",
        "miss_km",
        F.lag("screened_at").over(by_run).alias("previous_screened_at"),
        since(F.col("miss_km")).alias("miss_change_km"),
        (since(F.unix_micros("tca")) / float(MICROS_PER_SECOND)).alias("tca_shift_s"),
        since(F.col("run")).cast("long").alias("runs_since_previous"),
    )


def manoeuvres_before_approaches(manoeuvres: DataFrame, history: DataFrame) -> DataFrame:
    """Manoeuvres between the prediction of a close approach and the approach itself.

    Each is a candidate for collision avoidance, with the number of predictions, the
    objects on their other side and the closest one. Repeated predictions count once.
    Predictions meet manoeuvres on object and UTC day, so that an object with a large
    share of all predictions is spread over the days.
    """
    sides = F.array_distinct(
        F.array(
            F.struct(F.col("norad_a").alias("id"), F.col("norad_b").alias("other")),
            F.struct(F.col("norad_b").alias("id"), F.col("norad_a").alias("other")),
        )
    )
    days = F.sequence(utc_date("screened_at"), utc_date("tca"))
    predicted = (
        history.distinct()
        .where(F.col("screened_at") < F.col("tca"))
        .select("screened_at", "tca", "miss_km", F.explode(sides).alias("side"))
        .select("screened_at", "tca", "miss_km", "side.*", F.explode(days).alias("day"))
    )
    moved = manoeuvres.select("norad_cat_id", "epoch", "change_type", "delta_semi_major_axis_km")
    between = (F.col("screened_at") < F.col("epoch")) & (F.col("epoch") <= F.col("tca"))
    same_day = (F.col("id") == F.col("norad_cat_id")) & (F.col("day") == utc_date("epoch"))
    closest = F.min(F.struct("miss_km", -F.unix_micros("screened_at"), "other", "tca"))
    found = moved.join(predicted, same_day & between).groupBy(*moved.columns).agg(
        F.count("*").alias("predictions"), F.count_distinct("other").alias("other_objects"), closest.alias("closest")
    )
    return found.select(
        *moved.columns,
        "predictions",
        "other_objects",
        F.col("closest.other").alias("closest_norad"),
        F.col("closest.miss_km").alias("closest_miss_km"),
        F.col("closest.tca").alias("closest_tca"),
    )


CONJUNCTION_TREND_SQL = """
WITH predictions AS (SELECT DISTINCT norad_a, norad_b, screened_at, tca, miss_km FROM screening_history),
runs AS (SELECT screened_at, row_number() OVER (ORDER BY screened_at) AS run FROM (SELECT DISTINCT screened_at FROM predictions)),
gaps AS (
  SELECT *, coalesce(epoch_us(tca) - lag(epoch_us(tca)) OVER w > 600000000, true) AS starts
  FROM predictions JOIN runs USING (screened_at)
  WINDOW w AS (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at)
),
encounters AS (
  SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY norad_a, norad_b ORDER BY tca, screened_at) AS BIGINT) AS encounter
  FROM gaps
)
SELECT norad_a, norad_b, encounter, screened_at, tca, miss_km,
  lag(screened_at) OVER w AS previous_screened_at,
  miss_km - lag(miss_km) OVER w AS miss_change_km,
  (epoch_us(tca) - lag(epoch_us(tca)) OVER w) / 1e6 AS tca_shift_s,
  run - lag(run) OVER w AS runs_since_previous
FROM encounters WINDOW w AS (PARTITION BY norad_a, norad_b, encounter ORDER BY run)
"""

MANOEUVRES_BEFORE_APPROACHES_SQL = f"""
WITH predictions AS (SELECT DISTINCT * FROM screening_history),
sides AS (
  SELECT norad_a AS id, norad_b AS other, screened_at, tca, miss_km FROM predictions
  UNION ALL SELECT norad_b, norad_a, screened_at, tca, miss_km FROM predictions WHERE norad_a <> norad_b
),
ranked AS (
  SELECT m.*, s.*, row_number() OVER (PARTITION BY norad_cat_id, epoch ORDER BY miss_km, screened_at DESC, other, tca) AS place
  FROM ({elements.MANOEUVRES_SQL}) m JOIN sides s ON id = norad_cat_id AND screened_at < epoch AND epoch <= tca
)
SELECT norad_cat_id, epoch, change_type, delta_semi_major_axis_km, count(*) AS predictions,
  count(DISTINCT other) AS other_objects, max(other) FILTER (place = 1) AS closest_norad,
  max(miss_km) FILTER (place = 1) AS closest_miss_km, max(tca) FILTER (place = 1) AS closest_tca
FROM ranked GROUP BY ALL
"""
