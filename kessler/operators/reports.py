"""Report views: top-k lists, trailing-week slices, headline figures and estimates.

Trailing windows are anchored on the data (the newest epoch or decay date),
computed as a scalar subquery over the same plan, so the whole view stays one
lazy plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.orbit import round_half_away, round_half_up
from kessler.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, days_between, utc_date
from kessler.operators import elements, marts, screening
from kessler.operators.sequence import with_previous

TRAILING_DAYS = 7
MAX_ELEMENT_AGE_DAYS = 14.0
FEED_START_YEAR = 1957
# Sketch size of the distinct-object estimate: 2^14 registers, about 0.8% error.
OBJECTS_SKETCH_LG_K = 14
# Rank accuracy of the gap quantiles: error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def _minus_days(ts: Column, days: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def with_anchor(df: DataFrame, source: DataFrame, column: str, name: str = "_anchor") -> DataFrame:
    """Attach the maximum of ``source[column]`` to every row (a scalar subquery)."""
    return df.withColumn(name, source.agg(F.max(column)).scalar())


def trailing_manoeuvres(manoeuvres: DataFrame, element_sets: DataFrame) -> DataFrame:
    """Manoeuvres with epoch in the week ending at the newest element-set epoch.

    Only ``max(epoch)`` of ``element_sets`` is read, so the raw snapshot table
    (same epochs) serves as well.
    """
    j = with_anchor(manoeuvres, element_sets, "epoch")
    return j.where(F.col("epoch") >= _minus_days(F.col("_anchor"), TRAILING_DAYS)).drop("_anchor")


def top_close_approaches(named: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` closest approaches, ranked, in feed precision."""
    top = named.orderBy("miss_km", "norad_a", "norad_b").limit(k)
    w = Window.orderBy("miss_km", "norad_a", "norad_b")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.unix_millis("tca").alias("tca_ms"),
        round_half_up("miss_km", 3).alias("miss_km"),
        round_half_up("relative_speed_kms", 2).alias("speed_kms"),
        "norad_a", "object_a", "type_a", "owner_a",
        "norad_b", "object_b", "type_b", "owner_b",
    )


def recent_reentries(reentries: DataFrame, k: int = 40) -> DataFrame:
    """Re-entries in the week ending at the newest decay date, newest first."""
    j = with_anchor(reentries, reentries, "decay_date")
    return (
        j.where(F.col("decay_date") >= F.date_sub(F.col("_anchor"), TRAILING_DAYS))
        .orderBy(F.desc("decay_date"), F.asc("norad_cat_id"))
        .limit(k)
        .select(
            F.col("norad_cat_id").alias("norad"),
            F.col("object_name").alias("name"),
            F.col("object_type").alias("type"),
            "owner",
            F.col("decay_date").cast("string").alias("decay_date"),
            "days_in_orbit",
        )
    )


def lowest_perigees(watch: DataFrame, k: int = 25) -> DataFrame:
    """Watch-list objects with the lowest perigees, in whole km."""
    r = watch.select(
        F.col("norad_cat_id").alias("norad"),
        F.col("object_name").alias("name"),
        F.col("object_type").alias("type"),
        "owner",
        round_half_away("perigee_km", 0).alias("perigee_km"),
        round_half_away("apogee_km", 0).alias("apogee_km"),
    )
    return r.orderBy("perigee_km", "norad").limit(k)


def largest_manoeuvres(manoeuvres: DataFrame, element_sets: DataFrame, k: int = 12) -> DataFrame:
    """The trailing week's largest changes of semi-major axis."""
    week = trailing_manoeuvres(manoeuvres, element_sets)
    return (
        week.orderBy(
            F.abs("delta_semi_major_axis_km").desc_nulls_last(), "norad_cat_id", "epoch"
        )
        .limit(k)
        .select(
            F.col("norad_cat_id").alias("norad"),
            F.col("object_name").alias("name"),
            "change_type",
            F.round("delta_semi_major_axis_km", 2).alias("delta_km"),
            round_half_away("perigee_km", 0).alias("perigee_km"),
            F.unix_millis("epoch").alias("epoch_ms"),
        )
    )


def top_owners(owners: DataFrame, k: int = 10) -> DataFrame:
    return owners.orderBy(F.desc("objects"), F.asc_nulls_last("owner")).limit(k)


def launch_series(launches: DataFrame) -> DataFrame:
    return (
        launches.where(F.col("launch_year") >= FEED_START_YEAR)
        .select(F.col("launch_year").alias("year"), "launches", "payloads", "starlink_payloads")
        .orderBy("year")
    )


def manoeuvres_this_week(manoeuvres: DataFrame, now: Column) -> DataFrame:
    """Manoeuvres with epoch at or after ``now`` minus seven days, newest first."""
    return (
        manoeuvres.where(F.col("epoch") >= _minus_days(now, TRAILING_DAYS))
        .select(
            "norad_cat_id",
            "object_name",
            "change_type",
            F.round("delta_semi_major_axis_km", 2).alias("km"),
            "epoch",
        )
        .orderBy(F.desc("epoch"), "norad_cat_id")
    )


def manoeuvres_by_type(manoeuvres: DataFrame, element_sets: DataFrame) -> DataFrame:
    return (
        trailing_manoeuvres(manoeuvres, element_sets)
        .groupBy("change_type")
        .agg(F.count("*").alias("n"))
    )


def headline_counts(dimension: DataFrame, named: DataFrame) -> DataFrame:
    """One row of in-orbit counts by type and the number of close pairs."""
    t = F.col("object_type")
    counts = dimension.where(F.col("is_in_orbit")).agg(
        F.count("*").alias("in_orbit"),
        F.count_if(t == "PAY").alias("payloads"),
        F.count_if(t == "DEB").alias("debris"),
        F.count_if(t == "R/B").alias("rocket_bodies"),
    )
    return counts.withColumn("pairs_5km", named.agg(F.count("*")).scalar())


def snapshot_time(sightings: DataFrame, column: str = "last_seen_at") -> DataFrame:
    """The newest sighting, or the current time when there is none.

    Equal over element sets (``last_seen_at``) and over the raw snapshots
    (``snapshot_at``); the latter needs only one pruned column.
    """
    t = F.coalesce(F.max(column), F.current_timestamp())
    one = sightings.agg(t.alias("snapshot_at"))
    return one.select("snapshot_at", utc_date("snapshot_at").alias("snapshot_date"))


def manoeuvres_by_owner(manoeuvres: DataFrame, dimension: DataFrame) -> DataFrame:
    owners = dimension.select("norad_cat_id", "owner")
    return (
        manoeuvres.join(owners, "norad_cat_id", "left")
        .groupBy("owner", "change_type")
        .agg(F.count("*").alias("manoeuvres"), F.count_distinct("norad_cat_id").alias("objects"))
    )


def tracking_staleness(dimension: DataFrame, as_of: DataFrame) -> DataFrame:
    """In-orbit objects with their element-set age against ``as_of(snapshot_at)``."""
    j = dimension.where(F.col("is_in_orbit")).withColumn(
        "_as_of", as_of.agg(F.max("snapshot_at")).scalar()
    )
    age = days_between("_as_of", "latest_epoch")
    return j.select(
        "norad_cat_id",
        "object_type",
        "latest_epoch",
        age.alias("age_days"),
        (age.isNull() | (F.abs(age) > F.lit(MAX_ELEMENT_AGE_DAYS))).alias("stale"),
    )


def download_redundancy(gp_snapshots: DataFrame) -> DataFrame:
    """Per group: rows, snapshots, objects, element sets, repeated rows and resend ratio.

    Whole rows are first folded to distinct rows with their copy counts (a
    partially aggregated shuffle), and all per-group figures come from that.
    """
    cols = gp_snapshots.columns
    distinct_rows = gp_snapshots.groupBy(*cols).agg(F.count("*").alias("_copies"))
    per_group = distinct_rows.groupBy("source_group").agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("_distinct_rows"),
        F.count_distinct("snapshot_at").alias("snapshots"),
        F.count_distinct("norad_cat_id").alias("objects"),
        F.count_distinct("norad_cat_id", "epoch").alias("element_sets"),
    )
    return per_group.select(
        "source_group",
        F.col("rows").cast("long").alias("rows"),
        "snapshots",
        "objects",
        "element_sets",
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        (F.col("rows") / F.col("element_sets")).alias("resend_ratio"),
    )


def objects_seen_sketches(gp_snapshots: DataFrame) -> DataFrame:
    """Mergeable distinct-object sketches per day and group (rolled up with ``hll_union_agg``)."""
    return gp_snapshots.groupBy("snapshot_date", "source_group").agg(
        F.hll_sketch_agg("norad_cat_id", OBJECTS_SKETCH_LG_K).alias("objects_sketch")
    )


def approx_objects_seen_per_day(gp_snapshots: DataFrame) -> DataFrame:
    """Estimated distinct objects per day and group from HLL sketches.

    Small groups stay in the sketch's exact list mode, so counts under a few
    hundred are exact; larger ones carry about 0.8% relative error.
    """
    return objects_seen_sketches(gp_snapshots).select(
        "snapshot_date",
        "source_group",
        F.hll_sketch_estimate("objects_sketch").cast("double").alias("objects_est"),
    )


def update_gaps(element_sets: DataFrame) -> DataFrame:
    """Hours between consecutive epochs of each object."""
    seq = with_previous(
        element_sets.select("norad_cat_id", "epoch"),
        key="norad_cat_id",
        order="epoch",
        carry=[],
        bucket=utc_date("epoch"),
    )
    return seq.where(F.col("prev_epoch").isNotNull()).select(
        "norad_cat_id",
        ((F.unix_micros("epoch") - F.unix_micros("prev_epoch")) / F.lit(float(MICROS_PER_HOUR))).alias(
            "gap_hours"
        ),
    )


def approx_update_gap_quantiles(element_sets: DataFrame, dimension: DataFrame) -> DataFrame:
    """Median and 90th percentile update gap per object type."""
    gaps = update_gaps(element_sets).join(
        dimension.select("norad_cat_id", "object_type"), "norad_cat_id", "left"
    )
    q = F.percentile_approx("gap_hours", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = gaps.groupBy("object_type").agg(F.count("*").alias("gaps"), q.alias("_q"))
    return agg.select(
        "object_type", "gaps", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours")
    )


# DuckDB statements of the report views, composed from the table statements.
WEEK_US = 7 * MICROS_PER_DAY


def trailing_manoeuvres_sql() -> str:
    return f"""
SELECT * FROM ({elements.MANOEUVRES_SQL}) AS m
WHERE epoch_us(epoch) >= (SELECT epoch_us(max(epoch)) FROM gp_snapshots) - {WEEK_US}
"""


def manoeuvres_by_type_sql() -> str:
    return f"SELECT change_type, count(*) AS n FROM ({trailing_manoeuvres_sql()}) AS w GROUP BY 1"


def largest_manoeuvres_sql(k: int = 12) -> str:
    return f"""
SELECT norad_cat_id AS norad, object_name AS name, change_type,
  round(delta_semi_major_axis_km, 2) AS delta_km, round(perigee_km) AS perigee_km,
  epoch_us(epoch) // 1000 AS epoch_ms
FROM ({trailing_manoeuvres_sql()}) AS w
ORDER BY abs(delta_semi_major_axis_km) DESC NULLS LAST, norad_cat_id, epoch LIMIT {int(k)}
"""


def manoeuvres_this_week_sql(now: str = "2026-11-05 00:00:00") -> str:
    return f"""
SELECT norad_cat_id, object_name, change_type, round(delta_semi_major_axis_km, 2) AS km, epoch
FROM ({elements.MANOEUVRES_SQL}) AS m
WHERE epoch_us(epoch) >= epoch_us(TIMESTAMPTZ '{now}+00') - {WEEK_US}
ORDER BY epoch DESC, norad_cat_id
"""


def top_owners_sql(k: int = 10) -> str:
    return f"""
SELECT * FROM ({marts.owners_sql(elements.ELEMENT_SETS_SQL)}) AS o
ORDER BY objects DESC, owner NULLS LAST LIMIT {int(k)}
"""


def launch_series_sql() -> str:
    return f"""
SELECT launch_year AS year, launches, payloads, starlink_payloads
FROM ({marts.launches_sql(elements.ELEMENT_SETS_SQL)}) AS l WHERE launch_year >= 1957 ORDER BY year
"""


def lowest_perigees_sql(k: int = 25) -> str:
    return f"""
SELECT norad_cat_id AS norad, object_name AS name, object_type AS type, owner,
  round(perigee_km) AS perigee_km, round(apogee_km) AS apogee_km
FROM ({marts.reentry_watch_sql(elements.ELEMENT_SETS_SQL)}) AS w
ORDER BY round(perigee_km), norad_cat_id LIMIT {int(k)}
"""


def recent_reentries_sql(k: int = 40) -> str:
    return f"""
WITH r AS ({marts.reentries_sql(elements.ELEMENT_SETS_SQL)})
SELECT norad_cat_id AS norad, object_name AS name, object_type AS type, owner,
  strftime(decay_date, '%Y-%m-%d') AS decay_date, days_in_orbit
FROM r WHERE decay_date >= (SELECT max(decay_date) FROM r) - 7
ORDER BY r.decay_date DESC, norad_cat_id LIMIT {int(k)}
"""


SNAPSHOT_TIME_SQL = """
SELECT max(snapshot_at) AS snapshot_at, CAST(timezone('UTC', max(snapshot_at)) AS DATE) AS snapshot_date
FROM gp_snapshots
"""


def headline_counts_sql() -> str:
    return f"""
SELECT count(*) AS in_orbit,
  count(*) FILTER (WHERE object_type = 'PAY') AS payloads,
  count(*) FILTER (WHERE object_type = 'DEB') AS debris,
  count(*) FILTER (WHERE object_type = 'R/B') AS rocket_bodies,
  (SELECT count(*) FROM ({screening.APPROACHES_SQL}) AS a) AS pairs_5km
FROM ({marts.dimension_sql(elements.ELEMENT_SETS_SQL)}) AS d WHERE is_in_orbit
"""


def manoeuvres_by_owner_sql() -> str:
    return f"""
SELECT d.owner, m.change_type, count(*) AS manoeuvres, count(DISTINCT m.norad_cat_id) AS objects
FROM ({elements.MANOEUVRES_SQL}) AS m
LEFT JOIN ({marts.dimension_sql(elements.ELEMENT_SETS_SQL)}) AS d USING (norad_cat_id)
GROUP BY 1, 2
"""


def tracking_staleness_sql() -> str:
    return f"""
WITH d AS ({marts.dimension_sql(elements.ELEMENT_SETS_SQL)}),
a AS (SELECT epoch_us(max(snapshot_at)) AS as_of FROM gp_snapshots)
SELECT norad_cat_id, object_type, latest_epoch,
  (a.as_of - epoch_us(latest_epoch)) / {float(MICROS_PER_DAY)} AS age_days,
  latest_epoch IS NULL OR abs((a.as_of - epoch_us(latest_epoch)) / {float(MICROS_PER_DAY)}) > 14 AS stale
FROM d, a WHERE is_in_orbit
"""


DOWNLOAD_REDUNDANCY_SQL = """
WITH g AS (
  SELECT source_group, count(*) AS rows, count(DISTINCT snapshot_at) AS snapshots,
    count(DISTINCT norad_cat_id) AS objects, count(DISTINCT (norad_cat_id, epoch)) AS element_sets
  FROM gp_snapshots GROUP BY 1
), u AS (SELECT source_group, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM gp_snapshots) GROUP BY 1)
SELECT g.source_group, rows, snapshots, objects, element_sets, rows - distinct_rows AS repeated_rows,
  rows / element_sets AS resend_ratio
FROM g JOIN u USING (source_group)
"""


# Statements with the report defaults.
MANOEUVRES_BY_TYPE_SQL = manoeuvres_by_type_sql()
LARGEST_MANOEUVRES_SQL = largest_manoeuvres_sql()
MANOEUVRES_THIS_WEEK_SQL = manoeuvres_this_week_sql()
TOP_OWNERS_SQL = top_owners_sql()
LAUNCH_SERIES_SQL = launch_series_sql()
LOWEST_PERIGEES_SQL = lowest_perigees_sql()
RECENT_REENTRIES_SQL = recent_reentries_sql()
HEADLINE_COUNTS_SQL = headline_counts_sql()
MANOEUVRES_BY_OWNER_SQL = manoeuvres_by_owner_sql()
TRACKING_STALENESS_SQL = tracking_staleness_sql()
