"""Catalogue history: latest rows, day-grain change log and type 2 history.

The catalogue is downloaded whole every day. Storing only the days on which an
object's tracked attributes change keeps the history small while still letting
any past day be reconstructed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.time import utc_date
from kessler.schemas import CATALOGUE_FIELDS, TRACKED_FIELDS

CATALOGUE_COLUMNS = [n for n, _ in CATALOGUE_FIELDS]
LATEST_COLUMNS = CATALOGUE_COLUMNS + ["snapshot_at", "snapshot_date"]
CHANGE_COLUMNS = ["norad_cat_id", "snapshot_date"] + TRACKED_FIELDS + ["attr_hash"]
HISTORY_COLUMNS = (
    ["norad_cat_id", "version"] + TRACKED_FIELDS + ["valid_from", "valid_to", "is_current"]
)

DEFAULT_TODAY = dt.date(2026, 11, 5)
EMPTY_LOG_DAY = dt.date(1900, 1, 1)


def build_catalogue_latest(satcat: DataFrame) -> DataFrame:
    """Each object's newest catalogue row; objects missing later keep their last row."""
    rest = [c for c in CATALOGUE_COLUMNS if c != "norad_cat_id"]
    agg = satcat.groupBy("norad_cat_id").agg(F.max(F.struct("snapshot_at", *rest)).alias("_r"))
    return agg.select(
        "norad_cat_id",
        *[F.col(f"_r.{c}").alias(c) for c in rest],
        F.col("_r.snapshot_at").alias("snapshot_at"),
        utc_date("_r.snapshot_at").alias("snapshot_date"),
    )


def upsert_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace stored rows of objects present in ``batch`` by their newest batch row."""
    fresh = build_catalogue_latest(batch)
    kept = stored.join(fresh.select("norad_cat_id"), "norad_cat_id", "left_anti")
    return kept.unionByName(fresh).select(*LATEST_COLUMNS)


def attr_hash(*cols: Column | str) -> Column:
    """MD5 of the non-null tracked values joined by '|' (dates as yyyy-MM-dd)."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def completed_days(satcat: DataFrame, today, after=None) -> DataFrame:
    """Each object's last row per completed UTC day (before ``today``, after ``after``).

    The day filter is also put on ``snapshot_date`` so that Parquet partition
    pruning skips whole days.
    """
    day = utc_date("snapshot_at")
    today_lit = F.lit(today).cast("date")
    rows = satcat.where(day < today_lit).where(F.col("snapshot_date") <= today_lit)
    if after is not None:
        after_lit = F.lit(after).cast("date")
        rows = rows.where(day > after_lit).where(F.col("snapshot_date") >= after_lit)
    return rows


def daily_last(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per object and UTC day: the row with the latest ``snapshot_at``."""
    keyed = rows.withColumn("_day", utc_date("snapshot_at"))
    agg = keyed.groupBy("norad_cat_id", "_day").agg(
        F.max(F.struct("snapshot_at", *columns)).alias("_r")
    )
    return agg.select(
        "norad_cat_id",
        F.col("_day").alias("snapshot_date"),
        *[F.col(f"_r.{c}").alias(c) for c in columns],
    )


def hashed_days(satcat: DataFrame, today, after=None) -> DataFrame:
    daily = daily_last(completed_days(satcat, today, after), TRACKED_FIELDS)
    return daily.withColumn("attr_hash", attr_hash(*TRACKED_FIELDS))


def keep_changes(hashed: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Keep each object's first day and every day whose hash differs from the previous day.

    ``seed`` (norad_cat_id, prev_hash) gives the hash each object had before
    the first day of ``hashed``. An object's days are bounded by the calendar,
    so the per-object window stays small.
    """
    w = Window.partitionBy("norad_cat_id").orderBy("snapshot_date")
    prev = F.lag("attr_hash").over(w)
    with_prev = hashed.withColumn("_prev", prev).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    if seed is not None:
        with_prev = with_prev.join(seed, "norad_cat_id", "left").withColumn(
            "_prev", F.when(F.col("_first"), F.col("prev_hash")).otherwise(F.col("_prev"))
        )
    keep = F.col("_prev").isNull() | (F.col("_prev") != F.col("attr_hash"))
    return with_prev.where(keep).select(*CHANGE_COLUMNS)


def build_catalogue_changes(satcat: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Day-grain change log of the tracked catalogue attributes."""
    return keep_changes(hashed_days(satcat, today))


def append_changes(stored: DataFrame, satcat: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Rows to append to a stored change log: new completed days that change.

    Only days after the stored maximum are read from the snapshots; each object's
    first new day is compared with its newest stored hash. Running it again after
    appending finds nothing new.
    """
    high = stored.agg(F.max("snapshot_date")).first()[0] or EMPTY_LOG_DAY
    seed = stored.groupBy("norad_cat_id").agg(
        F.max_by("attr_hash", "snapshot_date").alias("prev_hash")
    )
    return keep_changes(hashed_days(satcat, today, after=high), seed)


def build_object_history(changes: DataFrame) -> DataFrame:
    """Type 2 history: numbered versions, each valid until the next one starts."""
    w = Window.partitionBy("norad_cat_id").orderBy("snapshot_date")
    return changes.select(
        "norad_cat_id",
        F.row_number().over(w).cast("long").alias("version"),
        *TRACKED_FIELDS,
        F.col("snapshot_date").alias("valid_from"),
        F.lead("snapshot_date").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def catalogue_as_of(history: DataFrame, day) -> DataFrame:
    """The tracked attributes of every object as they stood on ``day``."""
    d = F.lit(day).cast("date")
    return history.where(
        (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to")))
    ).select("norad_cat_id", "version", *TRACKED_FIELDS)


def object_history(history: DataFrame, norad_cat_id: int) -> DataFrame:
    """One object's versions in order."""
    return (
        history.where(F.col("norad_cat_id") == F.lit(norad_cat_id))
        .select(
            "version",
            "object_name",
            "owner",
            "ops_status_code",
            "decay_date",
            "valid_from",
            "valid_to",
        )
        .orderBy("version")
    )


def docking_links(latest: DataFrame) -> DataFrame:
    """Undirected links from docked objects to the host id in their orbit centre."""
    centre = F.regexp_replace(F.col("orbit_center"), r"^\s+|\s+$", "")
    return latest.where(centre.rlike("^[0-9]+$")).select(
        F.col("norad_cat_id").alias("src"), centre.try_cast("long").alias("dst")
    ).where(F.col("dst").isNotNull())


LATEST_SQL = """
SELECT * EXCLUDE (rn, snapshot_date), CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY norad_cat_id ORDER BY snapshot_at DESC,
    object_name DESC NULLS LAST, object_id DESC NULLS LAST, object_type DESC NULLS LAST,
    ops_status_code DESC NULLS LAST, owner DESC NULLS LAST, launch_date DESC NULLS LAST,
    launch_site DESC NULLS LAST, decay_date DESC NULLS LAST, period_min DESC NULLS LAST,
    inclination DESC NULLS LAST, apogee_km DESC NULLS LAST, perigee_km DESC NULLS LAST,
    rcs_m2 DESC NULLS LAST, data_status_code DESC NULLS LAST, orbit_center DESC NULLS LAST,
    orbit_type DESC NULLS LAST) AS rn
  FROM satcat_snapshots
) WHERE rn = 1
"""

_DAILY_SQL = """
SELECT * FROM (
  SELECT norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE) AS snapshot_date,
    object_name, object_type, ops_status_code, owner, decay_date, orbit_type, data_status_code,
    row_number() OVER (PARTITION BY norad_cat_id, CAST(timezone('UTC', snapshot_at) AS DATE)
      ORDER BY snapshot_at DESC, object_name DESC NULLS LAST, object_type DESC NULLS LAST,
        ops_status_code DESC NULLS LAST, owner DESC NULLS LAST, decay_date DESC NULLS LAST,
        orbit_type DESC NULLS LAST, data_status_code DESC NULLS LAST) AS rn
  FROM satcat_snapshots
  WHERE CAST(timezone('UTC', snapshot_at) AS DATE) < {today}
) WHERE rn = 1
"""


def _day_sql(day) -> str:
    """A DuckDB date expression: a date literal, or SQL text passed through."""
    return day if isinstance(day, str) else f"DATE '{day}'"


# The UTC day of the newest catalogue snapshot, for results built with "today"
# set to the day still open in a stream.
NEWEST_SNAPSHOT_DAY_SQL = "(SELECT CAST(timezone('UTC', max(snapshot_at)) AS DATE) FROM satcat_snapshots)"


def changes_sql(today=DEFAULT_TODAY) -> str:
    """DuckDB statement of the change log built with ``today``."""
    return f"""
WITH daily AS ({_DAILY_SQL.format(today=_day_sql(today))}),
hashed AS (
  SELECT *, md5(concat_ws('|', object_name, object_type, ops_status_code, owner,
    strftime(decay_date, '%Y-%m-%d'), orbit_type, data_status_code)) AS attr_hash
  FROM daily
), flagged AS (
  SELECT *, lag(attr_hash) OVER (PARTITION BY norad_cat_id ORDER BY snapshot_date) AS prev_hash
  FROM hashed
)
SELECT norad_cat_id, snapshot_date, object_name, object_type, ops_status_code, owner,
  decay_date, orbit_type, data_status_code, attr_hash
FROM flagged WHERE prev_hash IS NULL OR prev_hash <> attr_hash
"""


def history_sql(today=DEFAULT_TODAY) -> str:
    """DuckDB statement of the type 2 history built with ``today``."""
    return f"""
WITH changes AS ({changes_sql(today)})
SELECT norad_cat_id,
  row_number() OVER w AS version,
  object_name, object_type, ops_status_code, owner, decay_date, orbit_type, data_status_code,
  snapshot_date AS valid_from,
  lead(snapshot_date) OVER w AS valid_to,
  lead(snapshot_date) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY norad_cat_id ORDER BY snapshot_date)
"""


def as_of_sql(day, today=DEFAULT_TODAY) -> str:
    return f"""
WITH history AS ({history_sql(today)})
SELECT norad_cat_id, version, object_name, object_type, ops_status_code, owner, decay_date,
  orbit_type, data_status_code
FROM history
WHERE valid_from <= DATE '{day}' AND (valid_to IS NULL OR DATE '{day}' < valid_to)
"""


def history_lookup_sql(norad_cat_id: int, today=DEFAULT_TODAY) -> str:
    return f"""
WITH history AS ({history_sql(today)})
SELECT version, object_name, owner, ops_status_code, decay_date, valid_from, valid_to
FROM history WHERE norad_cat_id = {int(norad_cat_id)} ORDER BY version
"""


# Statements with the warehouse defaults.
CHANGES_SQL = changes_sql()
HISTORY_SQL = history_sql()
AS_OF_SQL = as_of_sql(dt.date(2026, 10, 20))
HISTORY_LOOKUP_SQL = history_lookup_sql(48213)
