"""Low orbits: how crowded each height is, and how soon watched objects come down."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.functions.orbit import EARTH_RADIUS_KM
from kessler.functions.time import MICROS_PER_DAY, days_between
from kessler.operators import elements, marts

SHELL_KM = 50
LOW_ORBIT_TOP_KM = 2000
REENTRY_HEIGHT_KM = 120.0
OUTLOOK_DAYS = 7


def time_below(height_km: Column) -> Column:
    """Fraction of its period that an object spends under ``height_km``.

    The object's ``perigee_km`` and ``apogee_km`` give its ellipse; the fraction is
    the mean anomaly at that height over half a turn.
    """
    middle = (F.col("perigee_km") + F.col("apogee_km")) / 2
    half_span = (F.col("apogee_km") - F.col("perigee_km")) / 2
    # Rounding may take the cosine just past 1 for a height next to perigee or apogee.
    anomaly = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (middle - height_km) / half_span)))
    eccentricity = half_span / (middle + EARTH_RADIUS_KM)
    return (
        F.when(height_km <= F.col("perigee_km"), 0.0)
        .when(height_km >= F.col("apogee_km"), 1.0)
        .otherwise((anomaly - eccentricity * F.sin(anomaly)) / math.pi)
    )


def low_orbit_crowding(dimension: DataFrame) -> DataFrame:
    """Objects that cross each shell of low orbit, and how many are in it on average.

    Objects without finite heights, or whose orbit would start below the Earth's
    centre, are left out. An object meets at most one row per shell, and shells are
    counted before the shuffle.
    """
    low, high = F.col("perigee_km"), F.col("apogee_km")
    known = (low > -EARTH_RADIUS_KM) & (low <= high) & (high < float("inf"))
    shells = F.array(*[F.lit(h).cast("long") for h in range(0, LOW_ORBIT_TOP_KM, SHELL_KM)])
    crossed = F.filter(shells, lambda h: (low < h + SHELL_KM) & (high >= h))
    rows = dimension.where(F.col("is_in_orbit") & known).select(
        "object_type", "perigee_km", "apogee_km", F.explode(crossed).alias("shell_km")
    )
    shell = F.col("shell_km")
    # A circular orbit exactly at a shell's floor lies in that shell.
    share = F.when(low == high, 1.0).otherwise(time_below(shell + SHELL_KM) - time_below(shell))
    counted = rows.withColumn("share", share).groupBy("shell_km").agg(
        F.count("*").alias("crossing"),
        F.sum("share").alias("expected"),
        F.sum(F.when(F.col("object_type") == "DEB", F.col("share"))).alias("debris"),
    )
    every = dimension.sparkSession.range(0, LOW_ORBIT_TOP_KM, SHELL_KM).withColumnRenamed("id", "shell_km")
    return every.join(counted, "shell_km", "left").select(
        "shell_km",
        F.coalesce("crossing", F.lit(0)).alias("objects_crossing"),
        F.coalesce("expected", F.lit(0.0)).alias("expected_objects"),
        F.coalesce("debris", F.lit(0.0)).alias("expected_debris"),
    )


def reentry_outlook(
    watch: DataFrame, element_sets: DataFrame, days: int = OUTLOOK_DAYS, reentry_km: float = REENTRY_HEIGHT_KM
) -> DataFrame:
    """How fast each watched object sinks, and the days until it reaches ``reentry_km``.

    The rate is the slope of a straight line through the perigees of the last ``days``;
    one element set gives no rate. Objects that don't sink get no day of re-entry.
    """
    age = days_between("epoch", "latest_epoch")
    since = F.unix_micros("latest_epoch") - F.lit(days * MICROS_PER_DAY)
    recent = (
        element_sets.where(F.col("perigee_km").isNotNull())
        .select("norad_cat_id", "epoch", F.col("perigee_km").alias("height"))
        .join(watch.select("norad_cat_id", "latest_epoch"), "norad_cat_id")
        .where((F.unix_micros("epoch") >= since) & (F.col("epoch") <= F.col("latest_epoch")))
    )
    rates = recent.groupBy("norad_cat_id").agg(
        F.count("*").alias("sets_used"), F.regr_slope("height", age).alias("perigee_rate_km_per_day")
    )
    rate = F.col("perigee_rate_km_per_day")
    left = F.when(F.col("perigee_km") <= reentry_km, 0.0).when(rate < 0, (reentry_km - F.col("perigee_km")) / rate)
    return watch.join(rates, "norad_cat_id", "left").select(
        "norad_cat_id",
        "perigee_km",
        "latest_epoch",
        F.coalesce("sets_used", F.lit(0)).alias("sets_used"),
        "perigee_rate_km_per_day",
        left.alias("days_to_reentry"),
    )


LOW_ORBIT_CROWDING_SQL = f"""
WITH objects AS (
  SELECT object_type, perigee_km AS p, apogee_km AS a, (perigee_km + apogee_km) / 2 AS m, (apogee_km - perigee_km) / 2 AS c
  FROM ({marts.DIMENSION_SQL}) WHERE is_in_orbit AND isfinite(perigee_km) AND isfinite(apogee_km)
    AND perigee_km > -6378.137 AND perigee_km <= apogee_km
), edges AS (
  SELECT s.range AS shell_km, o.*,
    CASE WHEN c > 0 THEN acos(greatest(-1, least(1, (m - s.range) / c))) END AS e0,
    CASE WHEN c > 0 THEN acos(greatest(-1, least(1, (m - s.range - 50) / c))) END AS e1
  FROM range(0, 2000, 50) s LEFT JOIN objects o ON p < s.range + 50 AND a >= s.range
), shares AS (
  SELECT *, CASE WHEN c = 0 THEN 1 ELSE (e1 - e0 - c / (m + 6378.137) * (sin(e1) - sin(e0))) / pi() END AS share FROM edges
)
SELECT shell_km, count(p) AS objects_crossing, coalesce(sum(share) FILTER (p IS NOT NULL), 0) AS expected_objects,
  coalesce(sum(share) FILTER (object_type = 'DEB'), 0) AS expected_debris
FROM shares GROUP BY shell_km
"""

REENTRY_OUTLOOK_SQL = f"""
WITH watch AS ({marts.REENTRY_WATCH_SQL}),
rates AS (
  SELECT w.norad_cat_id, count(*) AS n,
    CASE WHEN count(*) > 1 THEN regr_slope(s.perigee_km, (epoch_us(s.epoch) - epoch_us(w.latest_epoch)) / 86400e6) END AS rate
  FROM watch w JOIN ({elements.ELEMENT_SETS_SQL}) s ON s.norad_cat_id = w.norad_cat_id AND s.perigee_km IS NOT NULL
    AND s.epoch BETWEEN w.latest_epoch - INTERVAL 7 DAY AND w.latest_epoch
  GROUP BY 1
)
SELECT w.norad_cat_id, perigee_km, latest_epoch, coalesce(n, 0) AS sets_used, rate AS perigee_rate_km_per_day,
  CASE WHEN perigee_km <= 120 THEN 0 WHEN rate < 0 THEN (120 - perigee_km) / rate END AS days_to_reentry
FROM watch w LEFT JOIN rates r ON w.norad_cat_id = r.norad_cat_id
"""
