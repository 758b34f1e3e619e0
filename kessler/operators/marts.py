"""Object dimension and the population, launch, ownership and re-entry marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions import orbit
from kessler.operators import catalogue, elements
from kessler.operators.catalogue import DEFAULT_TODAY

DIMENSION_COLUMNS = [
    "norad_cat_id",
    "object_name",
    "object_id",
    "object_type",
    "owner",
    "launch_date",
    "launch_site",
    "decay_date",
    "is_in_orbit",
    "ops_status_code",
    "rcs_m2",
    "size_class",
    "perigee_km",
    "apogee_km",
    "inclination",
    "period_min",
    "orbit_regime",
    "latest_epoch",
    "latest_mean_motion_dot",
    "catalogue_as_of",
]

REENTRY_WATCH_MAX_PERIGEE_KM = 250.0
CONSTELLATION_PREFIX = "STARLINK"
LAUNCH_KEY_CHARS = 8


def build_object_dimension(latest_catalogue: DataFrame, latest_elements: DataFrame) -> DataFrame:
    """Newest catalogue row joined to the latest element set of each object.

    Both inputs are one row per object produced by aggregations on
    ``norad_cat_id``, so the join reuses their hash partitioning.
    """
    c = latest_catalogue.alias("c")
    e = latest_elements.select(
        "norad_cat_id",
        "epoch",
        "perigee_km",
        "apogee_km",
        "inclination",
        "period_min",
        "orbit_regime",
        "mean_motion_dot",
    ).alias("e")
    j = c.join(e, F.col("c.norad_cat_id") == F.col("e.norad_cat_id"), "left")
    has_e = F.col("e.norad_cat_id").isNotNull()
    cat_regime = orbit.catalogue_regime("c.perigee_km", "c.apogee_km", "c.period_min")
    return j.select(
        F.col("c.norad_cat_id").alias("norad_cat_id"),
        "c.object_name",
        "c.object_id",
        "c.object_type",
        "c.owner",
        "c.launch_date",
        "c.launch_site",
        "c.decay_date",
        F.col("c.decay_date").isNull().alias("is_in_orbit"),
        "c.ops_status_code",
        "c.rcs_m2",
        orbit.size_class("c.rcs_m2").alias("size_class"),
        F.coalesce("e.perigee_km", "c.perigee_km").alias("perigee_km"),
        F.coalesce("e.apogee_km", "c.apogee_km").alias("apogee_km"),
        F.coalesce("e.inclination", "c.inclination").alias("inclination"),
        F.coalesce("e.period_min", "c.period_min").alias("period_min"),
        F.when(has_e, F.col("e.orbit_regime"))
        .when(F.col("c.decay_date").isNull(), cat_regime)
        .alias("orbit_regime"),
        F.col("e.epoch").alias("latest_epoch"),
        F.col("e.mean_motion_dot").alias("latest_mean_motion_dot"),
        F.col("c.snapshot_date").alias("catalogue_as_of"),
    )


def catalogued_objects(latest_catalogue: DataFrame) -> DataFrame:
    """The object dimension's catalogue columns, for tables that need no element sets."""
    return latest_catalogue.select(
        "norad_cat_id",
        "object_name",
        "object_id",
        "object_type",
        "owner",
        "launch_date",
        "decay_date",
        F.col("decay_date").isNull().alias("is_in_orbit"),
        F.col("snapshot_date").alias("catalogue_as_of"),
    )


def build_reentries(dimension: DataFrame, history: DataFrame) -> DataFrame:
    """Objects with a decay date, when it was first reported and for how long they flew."""
    first_report = (
        history.where(F.col("decay_date").isNotNull())
        .groupBy("norad_cat_id")
        .agg(F.min("valid_from").alias("first_decay_report"))
    )
    tracking_start = history.agg(F.min("valid_from")).scalar()
    decayed = dimension.where(F.col("decay_date").isNotNull())
    j = decayed.join(first_report, "norad_cat_id", "left").withColumn("tracking_start", tracking_start)
    reported = F.coalesce("first_decay_report", "catalogue_as_of")
    return j.select(
        "norad_cat_id",
        "object_name",
        "object_type",
        "owner",
        "launch_date",
        "decay_date",
        F.datediff("decay_date", "launch_date").cast("int").alias("days_in_orbit"),
        reported.alias("reported_on"),
        F.when(F.col("tracking_start").isNotNull(), reported == F.col("tracking_start")).alias(
            "known_before_tracking"
        ),
    )


def build_reentry_watch(dimension: DataFrame) -> DataFrame:
    """Objects in orbit with a perigee under 250 km and an element set, lowest first."""
    return (
        dimension.where(
            F.col("is_in_orbit")
            & (F.col("perigee_km") < REENTRY_WATCH_MAX_PERIGEE_KM)
            & F.col("latest_epoch").isNotNull()
        )
        .select(
            "norad_cat_id",
            "object_name",
            "object_type",
            "owner",
            "perigee_km",
            "apogee_km",
            "latest_mean_motion_dot",
            "latest_epoch",
        )
        .orderBy("perigee_km", "norad_cat_id")
    )


def population_days(satcat: DataFrame, today=DEFAULT_TODAY, after=None) -> DataFrame:
    """Each object's last catalogue row per completed day, restricted to objects in orbit."""
    cols = ["object_type", "decay_date", "perigee_km", "apogee_km", "period_min"]
    daily = catalogue.daily_last(catalogue.completed_days(satcat, today, after), cols)
    return daily.where(
        F.col("decay_date").isNull() | (F.col("decay_date") > F.col("snapshot_date"))
    ).withColumn(
        "orbit_regime", orbit.catalogue_regime("perigee_km", "apogee_km", "period_min")
    )


def count_population(days: DataFrame) -> DataFrame:
    return days.groupBy("snapshot_date", "object_type", "orbit_regime").agg(
        F.count("*").alias("objects")
    )


def build_orbit_population(satcat: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Objects in orbit per completed UTC day, object type and catalogue regime."""
    return count_population(population_days(satcat, today))


def population_new_days(stored: DataFrame, satcat: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Population rows of the days after the stored maximum and before ``today``."""
    high = stored.agg(F.max("snapshot_date")).first()[0] or catalogue.EMPTY_LOG_DAY
    return count_population(population_days(satcat, today, after=high))


def build_population_by_owner(satcat: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Objects in orbit per completed UTC day, owner and catalogue regime.

    Uses each object's last catalogue row of the day, like the population
    mart; a null owner is its own group.
    """
    cols = ["owner", "decay_date", "perigee_km", "apogee_km", "period_min"]
    daily = catalogue.daily_last(catalogue.completed_days(satcat, today), cols)
    in_orbit = daily.where(
        F.col("decay_date").isNull() | (F.col("decay_date") > F.col("snapshot_date"))
    ).withColumn("orbit_regime", orbit.catalogue_regime("perigee_km", "apogee_km", "period_min"))
    return in_orbit.groupBy("snapshot_date", "owner", "orbit_regime").agg(F.count("*").alias("objects"))


def build_launches_by_year(dimension: DataFrame) -> DataFrame:
    """Distinct launches, payloads, constellation payloads and debris per launch year."""
    rows = dimension.where(F.col("launch_date").isNotNull() & F.col("object_id").isNotNull())
    pay = F.col("object_type") == "PAY"
    return rows.groupBy(F.year("launch_date").cast("int").alias("launch_year")).agg(
        F.count_distinct(F.substring("object_id", 1, LAUNCH_KEY_CHARS)).alias("launches"),
        F.count_if(pay).alias("payloads"),
        F.count_if(pay & F.col("object_name").startswith(CONSTELLATION_PREFIX)).alias(
            "starlink_payloads"
        ),
        F.count_if(F.col("object_type") == "DEB").alias("debris_catalogued"),
    )


def build_owners_in_orbit(dimension: DataFrame) -> DataFrame:
    """Objects in orbit per owner, split into payloads, debris and rocket bodies."""
    t = F.col("object_type")
    return (
        dimension.where(F.col("is_in_orbit"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(t == "PAY").alias("payloads"),
            F.count_if(t == "DEB").alias("debris"),
            F.count_if(t == "R/B").alias("rocket_bodies"),
        )
        .orderBy(F.desc("objects"), F.asc_nulls_last("owner"))
    )


def population_change(population: DataFrame) -> DataFrame:
    """Day-over-day change per (type, regime) series; the series' days are bounded."""
    w = Window.partitionBy("object_type", "orbit_regime").orderBy("snapshot_date")
    prev = F.lag("objects").over(w)
    return population.select(
        "snapshot_date",
        "object_type",
        "orbit_regime",
        "objects",
        prev.alias("previous"),
        (F.col("objects") - prev).alias("change"),
    )


def dimension_sql(element_sets_sql: str) -> str:
    """DuckDB statement of the object dimension."""
    return f"""
WITH element_sets AS ({element_sets_sql}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch DESC) rn
    FROM element_sets) WHERE rn = 1
), cat AS ({catalogue.LATEST_SQL})
SELECT c.norad_cat_id, c.object_name, c.object_id, c.object_type, c.owner, c.launch_date,
  c.launch_site, c.decay_date, c.decay_date IS NULL AS is_in_orbit, c.ops_status_code, c.rcs_m2,
  CASE WHEN c.rcs_m2 IS NULL THEN 'unknown' WHEN c.rcs_m2 < 0.1 THEN 'small'
       WHEN c.rcs_m2 < 1.0 THEN 'medium' ELSE 'large' END AS size_class,
  coalesce(e.perigee_km, c.perigee_km) AS perigee_km,
  coalesce(e.apogee_km, c.apogee_km) AS apogee_km,
  coalesce(e.inclination, c.inclination) AS inclination,
  coalesce(e.period_min, c.period_min) AS period_min,
  CASE WHEN e.norad_cat_id IS NOT NULL THEN e.orbit_regime
       WHEN c.decay_date IS NULL THEN
         CASE WHEN c.apogee_km < 2000 THEN 'LEO'
              WHEN c.period_min BETWEEN 1400 AND 1480 THEN 'GEO'
              WHEN c.perigee_km >= 2000 AND c.apogee_km < 35586 THEN 'MEO'
              ELSE 'OTHER' END
  END AS orbit_regime,
  e.epoch AS latest_epoch, e.mean_motion_dot AS latest_mean_motion_dot,
  c.snapshot_date AS catalogue_as_of
FROM cat c LEFT JOIN latest e ON c.norad_cat_id = e.norad_cat_id
"""


def reentries_sql(element_sets_sql: str, today=DEFAULT_TODAY) -> str:
    return f"""
WITH dim AS ({dimension_sql(element_sets_sql)}),
history AS ({catalogue.history_sql(today)}),
first_report AS (
  SELECT norad_cat_id, min(valid_from) AS d FROM history WHERE decay_date IS NOT NULL GROUP BY 1
), start AS (SELECT min(valid_from) AS s FROM history)
SELECT dim.norad_cat_id, object_name, object_type, owner, launch_date, decay_date,
  CAST(decay_date - launch_date AS INTEGER) AS days_in_orbit,
  coalesce(fr.d, catalogue_as_of) AS reported_on,
  CASE WHEN start.s IS NULL THEN NULL ELSE coalesce(fr.d, catalogue_as_of) = start.s END
    AS known_before_tracking
FROM dim LEFT JOIN first_report fr ON dim.norad_cat_id = fr.norad_cat_id CROSS JOIN start
WHERE decay_date IS NOT NULL
"""


def reentry_watch_sql(element_sets_sql: str) -> str:
    return f"""
WITH dim AS ({dimension_sql(element_sets_sql)})
SELECT norad_cat_id, object_name, object_type, owner, perigee_km, apogee_km,
  latest_mean_motion_dot, latest_epoch
FROM dim WHERE is_in_orbit AND perigee_km < 250 AND latest_epoch IS NOT NULL
ORDER BY perigee_km, norad_cat_id
"""


def population_sql(today=DEFAULT_TODAY) -> str:
    return f"""
WITH daily AS (
  SELECT * FROM (
    SELECT norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date,
      object_type, decay_date, perigee_km, apogee_km, period_min,
      row_number() OVER (PARTITION BY norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE)
        ORDER BY snapshot_at DESC, object_type DESC NULLS LAST, decay_date DESC NULLS LAST,
        perigee_km DESC NULLS LAST, apogee_km DESC NULLS LAST, period_min DESC NULLS LAST) AS rn
    FROM satcat_snapshots
    WHERE CAST(timezone('UTC', snapshot_at) AS DATE) < {catalogue._day_sql(today)}
  ) WHERE rn = 1
)
SELECT snapshot_date, object_type,
  CASE WHEN apogee_km < 2000 THEN 'LEO'
       WHEN period_min BETWEEN 1400 AND 1480 THEN 'GEO'
       WHEN perigee_km >= 2000 AND apogee_km < 35586 THEN 'MEO'
       ELSE 'OTHER' END AS orbit_regime,
  count(*) AS objects
FROM daily WHERE decay_date IS NULL OR decay_date > snapshot_date
GROUP BY ALL
"""


def population_by_owner_sql(today=DEFAULT_TODAY) -> str:
    return f"""
WITH daily AS (
  SELECT * FROM (
    SELECT norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date,
      owner, decay_date, perigee_km, apogee_km, period_min,
      row_number() OVER (PARTITION BY norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE)
        ORDER BY snapshot_at DESC, owner DESC NULLS LAST, decay_date DESC NULLS LAST,
        perigee_km DESC NULLS LAST, apogee_km DESC NULLS LAST, period_min DESC NULLS LAST) AS rn
    FROM satcat_snapshots
    WHERE CAST(timezone('UTC', snapshot_at) AS DATE) < {catalogue._day_sql(today)}
  ) WHERE rn = 1
)
SELECT snapshot_date, owner,
  CASE WHEN apogee_km < 2000 THEN 'LEO'
       WHEN period_min BETWEEN 1400 AND 1480 THEN 'GEO'
       WHEN perigee_km >= 2000 AND apogee_km < 35586 THEN 'MEO'
       ELSE 'OTHER' END AS orbit_regime,
  count(*) AS objects
FROM daily WHERE decay_date IS NULL OR decay_date > snapshot_date
GROUP BY ALL
"""


def launches_sql(element_sets_sql: str) -> str:
    return f"""
WITH dim AS ({dimension_sql(element_sets_sql)})
SELECT CAST(year(launch_date) AS INTEGER) AS launch_year,
  count(DISTINCT left(object_id, 8)) AS launches,
  count(*) FILTER (WHERE object_type = 'PAY') AS payloads,
  count(*) FILTER (WHERE object_type = 'PAY' AND starts_with(object_name, 'STARLINK'))
    AS starlink_payloads,
  count(*) FILTER (WHERE object_type = 'DEB') AS debris_catalogued
FROM dim WHERE launch_date IS NOT NULL AND object_id IS NOT NULL
GROUP BY 1
"""


def owners_sql(element_sets_sql: str) -> str:
    return f"""
WITH dim AS ({dimension_sql(element_sets_sql)})
SELECT owner, count(*) AS objects,
  count(*) FILTER (WHERE object_type = 'PAY') AS payloads,
  count(*) FILTER (WHERE object_type = 'DEB') AS debris,
  count(*) FILTER (WHERE object_type = 'R/B') AS rocket_bodies
FROM dim WHERE is_in_orbit GROUP BY owner ORDER BY objects DESC, owner NULLS LAST
"""


def population_change_sql(today=DEFAULT_TODAY) -> str:
    return f"""
WITH pop AS ({population_sql(today)})
SELECT snapshot_date, object_type, orbit_regime, objects,
  lag(objects) OVER w AS previous, objects - lag(objects) OVER w AS change
FROM pop WINDOW w AS (PARTITION BY object_type, orbit_regime ORDER BY snapshot_date)
"""


# Statements with the warehouse defaults.
DIMENSION_SQL = dimension_sql(elements.ELEMENT_SETS_SQL)
REENTRIES_SQL = reentries_sql(elements.ELEMENT_SETS_SQL)
REENTRY_WATCH_SQL = reentry_watch_sql(elements.ELEMENT_SETS_SQL)
POPULATION_SQL = population_sql()
POPULATION_CHANGE_SQL = population_change_sql()
POPULATION_BY_OWNER_SQL = population_by_owner_sql()
LAUNCHES_SQL = launches_sql(elements.ELEMENT_SETS_SQL)
OWNERS_SQL = owners_sql(elements.ELEMENT_SETS_SQL)
