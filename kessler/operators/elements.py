"""Element-set history: deduplication, latest sets and manoeuvre detection.

Element-set downloads re-send the same set (object, epoch) many times until a
newer one exists. The element-set table keeps one row per (object, epoch) with
the attributes of its first sighting and the span over which it was seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessler.functions import orbit
from kessler.functions.time import minute_gap_days, utc_date
from kessler.operators.sequence import with_previous

KEY = ["norad_cat_id", "epoch"]

# Attribute columns of an element set, in table order after the key.
ATTRIBUTES = [
    "object_name",
    "object_id",
    "mean_motion",
    "eccentricity",
    "inclination",
    "ra_of_asc_node",
    "arg_of_pericenter",
    "mean_anomaly",
    "bstar",
    "mean_motion_dot",
    "mean_motion_ddot",
    "classification_type",
    "ephemeris_type",
    "element_set_no",
    "rev_at_epoch",
]

DERIVED = ["semi_major_axis_km", "period_min", "perigee_km", "apogee_km", "orbit_regime"]

COLUMNS = KEY + ATTRIBUTES + ["source_group", "first_seen_at", "last_seen_at"] + DERIVED

# Manoeuvre thresholds.
RAISE_KM = 0.5
LOWER_KM = 2.0
LOWER_MIN_PERIGEE_KM = 300.0
PLANE_CHANGE_DEG = 0.02
MAX_GAP_DAYS = 3.0

# Attributes that manoeuvre detection reads from each element set.
MANOEUVRE_INPUTS = ["object_name", "mean_motion", "eccentricity", "inclination"]

MANOEUVRE_COLUMNS = [
    "norad_cat_id",
    "object_name",
    "prev_epoch",
    "epoch",
    "gap_days",
    "delta_semi_major_axis_km",
    "delta_inclination_deg",
    "perigee_km",
    "change_type",
]
CHANGE_TYPES = ["raise", "lower", "plane_change"]


def with_orbit_columns(df: DataFrame) -> DataFrame:
    """Add semi-major axis, period, perigee, apogee and regime."""
    a = orbit.semi_major_axis_km("mean_motion")
    e = F.col("eccentricity")
    return (
        df.withColumn("semi_major_axis_km", a)
        .withColumn("period_min", orbit.period_min("mean_motion"))
        .withColumn("perigee_km", orbit.perigee_km("semi_major_axis_km", e))
        .withColumn("apogee_km", orbit.apogee_km("semi_major_axis_km", e))
        .withColumn(
            "orbit_regime",
            orbit.orbit_regime("perigee_km", "apogee_km", "eccentricity", "period_min"),
        )
    )


def attribute_prefix(needed: list[str] | None) -> list[str]:
    """The shortest prefix of ``ATTRIBUTES`` holding every needed attribute.

    Carrying a prefix keeps the first-sighting tie-break identical to the full
    build while shuffling fewer columns.
    """
    if needed is None:
        return list(ATTRIBUTES)
    last = max([ATTRIBUTES.index(c) for c in needed if c in ATTRIBUTES], default=-1)
    return ATTRIBUTES[: last + 1]


def sightings(gp_snapshots: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """Snapshot rows as sightings: each is first and last seen at its snapshot."""
    attrs = ATTRIBUTES if attributes is None else attributes
    return gp_snapshots.select(
        *KEY,
        *attrs,
        "source_group",
        F.col("snapshot_at").alias("first_seen_at"),
        F.col("snapshot_at").alias("last_seen_at"),
    )


def merge_sightings(rows: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per (object, epoch) from sightings or stored element sets.

    The earliest sighting (then the smallest group) gives the attributes; the
    seen-span is the union of all spans. ``min`` over a struct is a mergeable
    aggregate, so each map task folds its re-sent copies before the shuffle.
    """
    attrs = ATTRIBUTES if attributes is None else attributes
    first = F.min(F.struct("first_seen_at", "source_group", *attrs)).alias("_first")
    agg = rows.groupBy(*KEY).agg(first, F.max("last_seen_at").alias("last_seen_at"))
    flat = agg.select(
        *KEY,
        *[F.col(f"_first.{c}").alias(c) for c in attrs],
        F.col("_first.source_group").alias("source_group"),
        F.col("_first.first_seen_at").alias("first_seen_at"),
        "last_seen_at",
    )
    if attributes is None:
        return with_orbit_columns(flat).select(*COLUMNS)
    if "mean_motion" in attrs and "eccentricity" in attrs:
        flat = with_orbit_columns(flat)
    return flat


def build_element_sets(gp_snapshots: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """Distinct element sets with first and last sighting, orbit size and regime.

    ``needed`` narrows the carried attributes (see :func:`attribute_prefix`);
    by default every column is built.
    """
    attrs = None if needed is None else attribute_prefix(needed)
    return merge_sightings(sightings(gp_snapshots, attrs), attrs)


def latest_element_sets(element_sets: DataFrame) -> DataFrame:
    """Each object's element set with the greatest epoch (partial aggregation)."""
    rest = [c for c in element_sets.columns if c not in ("norad_cat_id", "epoch")]
    agg = element_sets.groupBy("norad_cat_id").agg(
        F.max(F.struct("epoch", *rest)).alias("_latest")
    )
    return agg.select(
        "norad_cat_id", *[F.col(f"_latest.{c}").alias(c) for c in ["epoch"] + rest]
    ).select(*element_sets.columns)


def latest_from_snapshots(gp_snapshots: DataFrame) -> DataFrame:
    """Each object's latest element set, straight from the snapshots in one scan.

    Equal to ``latest_element_sets(build_element_sets(gp))``: the greatest epoch's
    earliest sighting gives the attributes, its latest one ends the seen-span. Both
    are ordered structs, so map tasks fold their rows before the only shuffle.
    """
    rows = gp_snapshots.where(F.col("epoch").isNotNull())
    first = F.min(F.struct(-F.unix_micros("epoch"), "epoch", "snapshot_at", "source_group", *ATTRIBUTES)).alias("_first")
    last = F.max(F.struct("epoch", "snapshot_at")).alias("_last")
    flat = rows.groupBy("norad_cat_id").agg(first, last).select(
        "norad_cat_id",
        *[F.col(f"_first.{c}").alias(c) for c in ["epoch", *ATTRIBUTES, "source_group"]],
        F.col("_first.snapshot_at").alias("first_seen_at"),
        F.col("_last.snapshot_at").alias("last_seen_at"),
    )
    return with_orbit_columns(flat).select(*COLUMNS)


def change_type(delta_a, delta_i, later_perigee) -> F.Column:
    """First matching manoeuvre type; null deltas match nothing."""
    return (
        F.when(delta_a > RAISE_KM, "raise")
        .when((delta_a < -LOWER_KM) & (later_perigee > LOWER_MIN_PERIGEE_KM), "lower")
        .when(F.abs(delta_i) > PLANE_CHANGE_DEG, "plane_change")
    )


def consecutive_deltas(element_sets: DataFrame) -> DataFrame:
    """Each set after an object's first, with the change from its predecessor."""
    seq = with_previous(
        element_sets.select(
            "norad_cat_id", "epoch", "object_name", "semi_major_axis_km", "inclination", "perigee_km"
        ),
        key="norad_cat_id",
        order="epoch",
        carry=["semi_major_axis_km", "inclination"],
        bucket=utc_date("epoch"),
    )
    return seq.where(F.col("prev_epoch").isNotNull()).select(
        "norad_cat_id",
        "object_name",
        "prev_epoch",
        "epoch",
        minute_gap_days("epoch", "prev_epoch").alias("gap_days"),
        (F.col("semi_major_axis_km") - F.col("prev_semi_major_axis_km")).alias(
            "delta_semi_major_axis_km"
        ),
        (F.col("inclination") - F.col("prev_inclination")).alias("delta_inclination_deg"),
        "perigee_km",
    )


def detect_manoeuvres(element_sets: DataFrame) -> DataFrame:
    """Raises, lowerings and plane changes between consecutive element sets."""
    d = consecutive_deltas(element_sets)
    typed = d.withColumn(
        "change_type",
        change_type(
            F.col("delta_semi_major_axis_km"), F.col("delta_inclination_deg"), F.col("perigee_km")
        ),
    )
    return typed.where(
        (F.col("gap_days") <= MAX_GAP_DAYS) & F.col("change_type").isNotNull()
    ).select(*MANOEUVRE_COLUMNS)


# DuckDB statements stating the same results over the raw snapshot table.
ELEMENT_SETS_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY norad_cat_id, epoch ORDER BY snapshot_at, source_group,
      object_name NULLS FIRST, object_id NULLS FIRST, mean_motion, eccentricity, inclination,
      ra_of_asc_node, arg_of_pericenter, mean_anomaly, bstar, mean_motion_dot, mean_motion_ddot,
      classification_type NULLS FIRST, ephemeris_type, element_set_no, rev_at_epoch) AS rn,
    min(snapshot_at) OVER (PARTITION BY norad_cat_id, epoch) AS first_seen_at,
    max(snapshot_at) OVER (PARTITION BY norad_cat_id, epoch) AS last_seen_at
  FROM gp_snapshots
), sized AS (
  SELECT *,
    CASE WHEN mean_motion <> 0 THEN pow(398600.4418 / ((mean_motion * 2 * pi() / 86400)
      * (mean_motion * 2 * pi() / 86400)), 1::DOUBLE / 3) END AS semi_major_axis_km,
    CASE WHEN mean_motion <> 0 THEN 1440::DOUBLE / mean_motion END AS period_min
  FROM ranked WHERE rn = 1
), shaped AS (
  SELECT *,
    semi_major_axis_km * (1 - eccentricity) - 6378.137 AS perigee_km,
    semi_major_axis_km * (1 + eccentricity) - 6378.137 AS apogee_km
  FROM sized
)
SELECT norad_cat_id, epoch, object_name, object_id, mean_motion, eccentricity, inclination,
  ra_of_asc_node, arg_of_pericenter, mean_anomaly, bstar, mean_motion_dot, mean_motion_ddot,
  classification_type, ephemeris_type, element_set_no, rev_at_epoch, source_group,
  first_seen_at, last_seen_at, semi_major_axis_km, period_min, perigee_km, apogee_km,
  CASE WHEN eccentricity >= 0.25 THEN 'HEO'
       WHEN apogee_km < 2000 THEN 'LEO'
       WHEN period_min BETWEEN 1400 AND 1480 AND eccentricity < 0.01 THEN 'GEO'
       WHEN perigee_km >= 2000 AND apogee_km < 35586 THEN 'MEO'
       ELSE 'OTHER' END AS orbit_regime
FROM shaped
"""

MANOEUVRES_SQL = f"""
WITH element_sets AS ({ELEMENT_SETS_SQL}),
deltas AS (
  SELECT norad_cat_id, object_name, epoch, perigee_km,
    lag(epoch) OVER w AS prev_epoch,
    semi_major_axis_km - lag(semi_major_axis_km) OVER w AS delta_semi_major_axis_km,
    inclination - lag(inclination) OVER w AS delta_inclination_deg
  FROM element_sets
  WINDOW w AS (PARTITION BY norad_cat_id ORDER BY epoch)
), typed AS (
  SELECT *,
    (epoch_us(date_trunc('minute', epoch)) - epoch_us(date_trunc('minute', prev_epoch)))
      / 60000000 / 1440::DOUBLE AS gap_days,
    CASE WHEN delta_semi_major_axis_km > 0.5 THEN 'raise'
         WHEN delta_semi_major_axis_km < -2.0 AND perigee_km > 300 THEN 'lower'
         WHEN abs(delta_inclination_deg) > 0.02 THEN 'plane_change' END AS change_type
  FROM deltas WHERE prev_epoch IS NOT NULL
)
SELECT norad_cat_id, object_name, prev_epoch, epoch, gap_days, delta_semi_major_axis_km,
  delta_inclination_deg, perigee_km, change_type
FROM typed WHERE gap_days <= 3 AND change_type IS NOT NULL
"""
