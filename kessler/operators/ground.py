"""Objects as seen from the turning Earth: passes over ground stations, and geostationary slots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.time import days_between, utc_timestamp_literal
from kessler.operators import elements, screening

EARTH_RADIUS_KM = 6378.137
#: Angle of the Earth at noon on 1 January 2000, and its turn per day, in degrees.
EARTH_ANGLE = 280.46061837
EARTH_TURN = 360.98564736629
#: Name, latitude and longitude in degrees.
STATIONS = (("north", 65.0, -148.0), ("middle", 48.0, 11.0), ("south", -33.0, 151.0))
MIN_ELEVATION_DEG = 10.0

SCREENING_START = "2026-11-05 00:00:00"
MAX_AGE_DAYS = 14
HORIZON_DAYS = 30
SLOT_GAP_DEG = 0.1


def earth_angle(at: Column | str) -> Column:
    """How far the Earth has turned, in degrees, not reduced to one turn."""
    return EARTH_ANGLE + EARTH_TURN * days_between(at, utc_timestamp_literal("2000-01-01 12:00:00"))


def station_passes(
    states: DataFrame, stations=STATIONS, min_elevation_deg: float = MIN_ELEVATION_DEG
) -> DataFrame:
    """Each unbroken run of an object's states at least ``min_elevation_deg`` above a station's horizon.

    ``cut`` marks passes that reach the object's first or last state, so that they may
    be longer. States after a failed propagation or without a position are left out.
    """
    usable = screening.usable_states(states).select("norad_cat_id", "step", "t", "x", "y", "z")
    by_step = Window.partitionBy("norad_cat_id").orderBy("step")
    numbered = usable.withColumn("n", F.row_number().over(by_step)).withColumn(
        "end", (F.col("n") == 1) | F.lead("n").over(by_step).isNull()
    )
    places = F.array(*[F.struct(F.lit(n).alias("station"), F.lit(a).alias("lat"), F.lit(o).alias("lon")) for n, a, o in stations])
    turned = F.radians(F.col("lon") + earth_angle("t"))
    level = F.cos(F.radians("lat")) * EARTH_RADIUS_KM
    seen = numbered.select("*", F.inline(places)).withColumns(
        {"sx": level * F.cos(turned), "sy": level * F.sin(turned), "sz": F.sin(F.radians("lat")) * EARTH_RADIUS_KM}
    )
    away = [(F.col(a) - F.col(f"s{a}"), F.col(f"s{a}")) for a in "xyz"]
    up = sum((d * s for d, s in away), F.lit(0.0)) / EARTH_RADIUS_KM
    seen = seen.withColumn("range_km", F.sqrt(sum((d * d for d, _ in away), F.lit(0.0)))).withColumn(
        "elevation", F.degrees(F.asin(F.try_divide(up, F.col("range_km"))))
    )
    high = seen.where(F.col("elevation") >= min_elevation_deg)
    # States next to each other keep the difference between their two numbers.
    in_sight = F.row_number().over(Window.partitionBy("norad_cat_id", "station").orderBy("step"))
    peak = F.max(F.struct("elevation", (-F.col("step")).alias("earliest"), "t", "range_km"))
    return (
        high.withColumn("run", F.col("n") - in_sight)
        .groupBy("norad_cat_id", "station", "run")
        .agg(F.min_by("t", "step").alias("starts_at"), F.max_by("t", "step").alias("ends_at"), peak.alias("peak"), F.bool_or("end").alias("cut"))
        .select(
            "station",
            "norad_cat_id",
            "starts_at",
            "ends_at",
            F.col("peak.t").alias("peak_at"),
            F.col("peak.elevation").alias("peak_elevation_deg"),
            F.col("peak.range_km").alias("range_km"),
            "cut",
        )
    )


def _signed(degrees: Column) -> Column:
    """The same direction from -180 (inclusive) to 180."""
    return F.pmod(degrees + 180.0, F.lit(360.0)) - 180.0


def slot_conflicts(
    latest: DataFrame,
    start: str = SCREENING_START,
    horizon_days: int = HORIZON_DAYS,
    gap_deg: float = SLOT_GAP_DEG,
    max_age_days: float = MAX_AGE_DAYS,
) -> DataFrame:
    """Pairs of geostationary objects that share a slot or drift into one within ``horizon_days``.

    ``latest`` holds each object's latest element set. Objects meet per day and degree
    of longitude that they drift through, so only near ones are compared.
    """
    at = utc_timestamp_literal(start)
    age = days_between(at, "epoch")
    position = F.col("ra_of_asc_node") + F.col("arg_of_pericenter") + F.col("mean_anomaly") + 360 * F.col("mean_motion") * age
    objects = latest.where((F.col("orbit_regime") == "GEO") & (F.abs(age) <= max_age_days)).select(
        F.col("norad_cat_id").alias("norad"),
        F.col("mean_motion").alias("motion"),
        F.pmod(position - earth_angle(at), F.lit(360.0)).alias("longitude"),
        (360 * F.col("mean_motion") - EARTH_TURN).alias("drift"),
    )
    from_, to = (F.col("longitude") + F.col("drift") * (F.col("day") + d) for d in (0, 1))
    cells = F.sequence(F.floor(F.least(from_, to) - gap_deg), F.floor(F.greatest(from_, to) + gap_deg))
    spread = objects.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))).withColumn(
        "cell", F.explode(F.array_distinct(F.transform(cells, lambda c: F.pmod(c, F.lit(360)))))
    )

    def side(s: str) -> DataFrame:
        return spread.select("day", "cell", *[F.col(c).alias(f"{c}_{s}") for c in objects.columns])

    closing = F.col("drift_a") - F.col("drift_b")
    apart = _signed(F.col("longitude_a") - F.col("longitude_b"))
    # Degrees until the gap has shrunk to gap_deg, in the direction in which it changes.
    to_go = F.when(closing > 0, F.pmod(-gap_deg - apart, F.lit(360.0))).when(closing < 0, F.pmod(apart - gap_deg, F.lit(360.0)))
    days = F.when(F.abs(apart) <= gap_deg, 0.0).otherwise(F.try_divide(to_go, F.abs(closing)))
    return (
        side("a").join(side("b").hint("merge"), ["day", "cell"]).where("norad_a < norad_b")
        .withColumn("days_to_conflict", days)
        .where(F.col("days_to_conflict") <= horizon_days)
        .select(
            "norad_a",
            "norad_b",
            F.abs(apart).alias("gap_deg"),
            (360 * F.abs(F.col("motion_a") - F.col("motion_b"))).alias("relative_drift_deg_per_day"),
            "days_to_conflict",
            _signed(F.col("longitude_a") + F.col("drift_a") * F.col("days_to_conflict")).alias("longitude_deg"),
        )
        .dropDuplicates(["norad_a", "norad_b"])
    )


STATION_PASSES_SQL = f"""
WITH failed AS ({screening.MASK_SQL}),
states AS (
  SELECT norad_cat_id, step, t, x, y, z, row_number() OVER w AS n, count(*) OVER (PARTITION BY norad_cat_id) AS states
  FROM state_vectors LEFT JOIN failed USING (norad_cat_id)
  WHERE (dropped_from_step IS NULL OR step < dropped_from_step) AND isfinite(x) AND isfinite(y) AND isfinite(z)
  WINDOW w AS (PARTITION BY norad_cat_id ORDER BY step)
),
stations(station, lat, lon) AS (VALUES ('north', 65.0, -148.0), ('middle', 48.0, 11.0), ('south', -33.0, 151.0)),
turned AS (
  SELECT *, radians(lon + 280.46061837::DOUBLE + 360.98564736629::DOUBLE * ((epoch_us(t) - 946728000000000) / 86400e6)) AS angle
  FROM states, stations
),
placed AS (
  SELECT *, 6378.137 * cos(radians(lat)) * cos(angle) AS sx, 6378.137 * cos(radians(lat)) * sin(angle) AS sy,
    6378.137 * sin(radians(lat)) AS sz
  FROM turned
),
ranged AS (SELECT *, sqrt((x - sx) ** 2 + (y - sy) ** 2 + (z - sz) ** 2) AS range_km FROM placed),
raised AS (
  SELECT *, degrees(asin(((x - sx) * sx + (y - sy) * sy + (z - sz) * sz) / 6378.137 / range_km)) AS elevation FROM ranged
),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY norad_cat_id, station ORDER BY step) AS run FROM raised WHERE elevation >= 10
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY norad_cat_id, station, run ORDER BY elevation DESC, step) AS place FROM runs)
SELECT station, norad_cat_id, arg_min(t, step) AS starts_at, arg_max(t, step) AS ends_at, max(t) FILTER (place = 1) AS peak_at,
  max(elevation) AS peak_elevation_deg, max(range_km) FILTER (place = 1) AS range_km, bool_or(n = 1 OR n = states) AS cut
FROM ranked GROUP BY station, norad_cat_id, run
"""

SLOT_CONFLICTS_SQL = f"""
WITH sets AS ({elements.ELEMENT_SETS_SQL}),
latest AS (SELECT * FROM sets QUALIFY row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch DESC) = 1),
objects AS (
  SELECT norad_cat_id AS norad, mean_motion AS motion, 360 * mean_motion - 360.98564736629::DOUBLE AS drift,
    ra_of_asc_node + arg_of_pericenter + mean_anomaly
      + 360 * mean_motion * ((epoch_us(TIMESTAMPTZ '2026-11-05 00:00:00+00') - epoch_us(epoch)) / 86400e6)
      - 280.46061837::DOUBLE - 360.98564736629::DOUBLE * 9804.5 AS lon
  FROM latest
  WHERE orbit_regime = 'GEO' AND abs(epoch_us(TIMESTAMPTZ '2026-11-05 00:00:00+00') - epoch_us(epoch)) <= 14 * 86400e6
),
pairs AS (
  SELECT a.norad AS norad_a, b.norad AS norad_b, a.lon, a.drift, 360 * abs(a.motion - b.motion) AS rate,
    a.drift >= b.drift AS gains, (a.lon - b.lon) - 360 * floor((a.lon - b.lon) / 360) AS ahead
  FROM objects a JOIN objects b ON a.norad < b.norad
),
timed AS (
  SELECT *, least(ahead, 360 - ahead) AS gap,
    CASE WHEN least(ahead, 360 - ahead) <= 0.1 THEN 0 WHEN rate = 0 THEN NULL
      WHEN gains THEN (359.9 - ahead) / rate ELSE (ahead - 0.1) / rate END AS days
  FROM pairs
)
SELECT norad_a, norad_b, gap AS gap_deg, rate AS relative_drift_deg_per_day, CAST(days AS DOUBLE) AS days_to_conflict,
  lon + drift * days + 180 - 360 * floor((lon + drift * days + 180) / 360) - 180 AS longitude_deg
FROM timed WHERE days <= 30
"""
