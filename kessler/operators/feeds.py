"""Published feeds: orbit-message projection, orbit feed and statistics feed.

The orbit feed has one row per object and is written by Spark as JSON lines
(one positional array per object), next to a small header document with the
snapshot time, field names, type names, headline counts and closest pairs.
The statistics feed is one document of bounded sections (top-k lists, the
launch series by year), assembled with ``collect_list`` over those small
inputs and rendered by ``to_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.functions.orbit import round_half_away, type_code
from kessler.functions.time import utc_iso_micros
from kessler.operators import elements, marts

OMM_COLUMNS = [
    "NORAD_CAT_ID",
    "OBJECT_NAME",
    "OBJECT_ID",
    "EPOCH",
    "MEAN_MOTION",
    "ECCENTRICITY",
    "INCLINATION",
    "RA_OF_ASC_NODE",
    "ARG_OF_PERICENTER",
    "MEAN_ANOMALY",
    "EPHEMERIS_TYPE",
    "CLASSIFICATION_TYPE",
    "ELEMENT_SET_NO",
    "REV_AT_EPOCH",
    "BSTAR",
    "MEAN_MOTION_DOT",
    "MEAN_MOTION_DDOT",
]

ORBIT_FEED_FIELDS = [
    "norad", "name", "epoch_ms", "mean_motion", "ecc", "incl", "raan", "argp",
    "mean_anomaly", "bstar", "type", "owner",
]
# Names of the feed's type codes 0..3.
TYPE_NAMES = ["PAY", "DEB", "R/B", "OTHER"]
FEED_PAIRS = 12
JSON_OPTIONS = {"ignoreNullFields": "false"}


def omm_projection(latest_sets: DataFrame) -> DataFrame:
    """Latest element sets in upper-case orbit-message layout, epoch as ISO text."""
    cols = []
    for name in OMM_COLUMNS:
        if name == "EPOCH":
            cols.append(utc_iso_micros("epoch").alias(name))
        else:
            cols.append(F.col(name.lower()).alias(name))
    return latest_sets.select(*cols)


def _utc_seconds(ts: str) -> Column:
    return F.concat(F.substring(utc_iso_micros(ts), 1, 19), F.lit("Z"))


def significant(x: Column | str, digits: int) -> Column:
    """A double rounded to ``digits`` significant digits."""
    c = F.col(x) if isinstance(x, str) else x
    return F.format_string(f"%.{digits - 1}e", c).cast("double")


def orbit_feed_rows(latest_sets: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per object whose latest set has positive mean motion, in feed precision."""
    d = dimension.select("norad_cat_id", "object_type", "owner")
    j = latest_sets.where(F.col("mean_motion") > 0).join(d, "norad_cat_id", "left")
    return j.select(
        F.col("norad_cat_id").alias("norad"),
        F.col("object_name").alias("name"),
        F.unix_millis("epoch").alias("epoch_ms"),
        round_half_away("mean_motion", 8).alias("mean_motion"),
        round_half_away("eccentricity", 7).alias("ecc"),
        round_half_away("inclination", 4).alias("incl"),
        round_half_away("ra_of_asc_node", 4).alias("raan"),
        round_half_away("arg_of_pericenter", 4).alias("argp"),
        round_half_away("mean_anomaly", 4).alias("mean_anomaly"),
        significant("bstar", 5).alias("bstar"),
        type_code("object_type").alias("type"),
        "owner",
    ).orderBy("norad")


def _json_value(c: Column) -> Column:
    """JSON text of one scalar value (strings quoted and escaped, null as null)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def orbit_feed_lines(rows: DataFrame) -> DataFrame:
    """Each feed row as a positional JSON array (one text line per object)."""
    values = [_json_value(F.col(c)) for c in ORBIT_FEED_FIELDS]
    return rows.select(
        "norad", F.concat(F.lit("["), F.concat_ws(",", *values), F.lit("]")).alias("line")
    )


def orbit_feed_header(
    snapshot: DataFrame, headline: DataFrame, top_pairs: DataFrame, k: int = FEED_PAIRS
) -> DataFrame:
    """One-row header document of the orbit feed (bounded: ``k`` pairs, four counts)."""
    pairs = top_pairs.where(F.col("rank") <= k).agg(
        F.array_sort(
            F.collect_list(
                F.struct("rank", "norad_a", "norad_b", "tca_ms", "miss_km", "speed_kms", "object_a", "object_b")
            )
        ).alias("pairs")
    )
    counts = F.struct(
        *[headline.select(c).scalar().alias(c) for c in ("in_orbit", "payloads", "debris", "rocket_bodies", "pairs_5km")]
    )
    doc = snapshot.select(
        F.to_json(
            F.struct(
                _utc_seconds("snapshot_at").alias("snapshot_at"),
                F.col("snapshot_date").cast("string").alias("snapshot_date"),
                F.array(*[F.lit(f) for f in ORBIT_FEED_FIELDS]).alias("fields"),
                F.array(*[F.lit(t) for t in TYPE_NAMES]).alias("types"),
                counts.alias("counts"),
                F.coalesce(pairs.select("pairs").scalar(), F.array()).alias("closest_pairs"),
            ),
            JSON_OPTIONS,
        ).alias("document")
    )
    return doc


def _section(df: DataFrame, order: list[str], cols: list[str], name: str) -> DataFrame:
    """A bounded table folded into one ordered array column ``name``."""
    keyed = df.select(F.struct(*[F.col(c) for c in order]).alias("_k"), F.struct(*[F.col(c) for c in cols]).alias("_v"))
    return keyed.agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_k", "_v"))), lambda e: e["_v"]).alias(name)
    )


def statistics_document(
    snapshot: DataFrame,
    top_pairs: DataFrame,
    reentries: DataFrame,
    watch: DataFrame,
    changes_by_type: DataFrame,
    largest: DataFrame,
    launches: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """The statistics feed as one JSON document of bounded sections."""
    sections = [
        _section(top_pairs, ["rank"], top_pairs.columns, "close_approaches"),
        _section(
            reentries.withColumn("_neg", -F.datediff(F.col("decay_date").cast("date"), F.lit("1970-01-01"))),
            ["_neg", "norad"], [c for c in reentries.columns], "reentries",
        ),
        _section(watch, ["perigee_km", "norad"], watch.columns, "reentry_watch"),
        _section(changes_by_type, ["change_type"], changes_by_type.columns, "orbit_change_counts"),
        _section(
            largest.withColumn("_abs", -F.abs("delta_km")), ["_abs", "norad", "epoch_ms"], largest.columns, "largest_orbit_changes"
        ),
        _section(launches, ["year"], launches.columns, "launches_by_year"),
        _section(
            owners.withColumn("_neg", -F.col("objects")).withColumn("_null", F.col("owner").isNull()),
            ["_neg", "_null", "owner"], owners.columns, "owners",
        ),
    ]
    fields = [_utc_seconds("snapshot_at").alias("snapshot_at")] + [
        s.select(s.columns[0]).scalar().alias(s.columns[0]) for s in sections
    ]
    return snapshot.select(F.to_json(F.struct(*fields), JSON_OPTIONS).alias("document"))


def _latest_sets_sql(element_sets_sql: str) -> str:
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch DESC) AS rn
  FROM ({element_sets_sql}) AS e) WHERE rn = 1
"""


def omm_projection_sql(element_sets_sql: str) -> str:
    """DuckDB statement of the orbit-message projection."""
    return f"""
SELECT norad_cat_id AS NORAD_CAT_ID, object_name AS OBJECT_NAME, object_id AS OBJECT_ID,
  strftime(timezone('UTC', epoch), '%Y-%m-%dT%H:%M:%S.%f') AS EPOCH,
  mean_motion AS MEAN_MOTION, eccentricity AS ECCENTRICITY, inclination AS INCLINATION,
  ra_of_asc_node AS RA_OF_ASC_NODE, arg_of_pericenter AS ARG_OF_PERICENTER, mean_anomaly AS MEAN_ANOMALY,
  ephemeris_type AS EPHEMERIS_TYPE, classification_type AS CLASSIFICATION_TYPE,
  element_set_no AS ELEMENT_SET_NO, rev_at_epoch AS REV_AT_EPOCH, bstar AS BSTAR,
  mean_motion_dot AS MEAN_MOTION_DOT, mean_motion_ddot AS MEAN_MOTION_DDOT
FROM ({_latest_sets_sql(element_sets_sql)}) AS l
"""


def orbit_feed_sql(element_sets_sql: str, dimension_sql: str) -> str:
    """DuckDB statement of the orbit feed rows."""
    return f"""
SELECT l.norad_cat_id AS norad, l.object_name AS name, epoch_us(l.epoch) // 1000 AS epoch_ms,
  round(l.mean_motion, 8) AS mean_motion, round(l.eccentricity, 7) AS ecc,
  round(l.inclination, 4) AS incl, round(l.ra_of_asc_node, 4) AS raan,
  round(l.arg_of_pericenter, 4) AS argp, round(l.mean_anomaly, 4) AS mean_anomaly,
  CAST(printf('%.4e', l.bstar) AS DOUBLE) AS bstar,
  CAST(CASE d.object_type WHEN 'PAY' THEN 0 WHEN 'DEB' THEN 1 WHEN 'R/B' THEN 2 ELSE 3 END AS INTEGER) AS type,
  d.owner
FROM ({_latest_sets_sql(element_sets_sql)}) AS l
LEFT JOIN ({dimension_sql}) AS d ON d.norad_cat_id = l.norad_cat_id
WHERE l.mean_motion > 0 ORDER BY norad
"""


# Statements with the warehouse defaults.
OMM_PROJECTION_SQL = omm_projection_sql(elements.ELEMENT_SETS_SQL)
ORBIT_FEED_SQL = orbit_feed_sql(elements.ELEMENT_SETS_SQL, marts.DIMENSION_SQL)
