"""Data-quality checks. Each returns its violations; an empty result passes.

Table checks take named tables ``{name: DataFrame}`` so one check can scan
several tables; their outputs carry the table name. Snapshot checks return
one row with a ``passed`` flag. :func:`violations_by_row` counts the violations of
several checks in one pass, and :func:`publish_allowed` gates publishing on a report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessler.functions.time import utc_iso_micros
from kessler.operators import catalogue, elements, marts, screening

PERIGEE_TOLERANCE_KM = 0.001
MIN_CATALOGUE_ROWS = 60_000
MIN_ACTIVE_CHANGE_PCT = -10.0


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_keys(tables: dict[str, DataFrame], column: str = "norad_cat_id") -> DataFrame:
    """Non-null key values occurring more than once, per table."""
    return _union(
        [
            df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table_name"), column, "occurrences")
            for name, df in tables.items()
        ]
    )


def not_null(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``(table, df, column)`` checks with at least one null: the null count."""
    return _union(
        [
            df.agg(F.count_if(F.col(column).isNull()).alias("null_rows")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "null_rows"
            )
            for name, df, column in checks
        ]
    ).where(F.col("null_rows") > 0)


def accepted_values(checks: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Values outside the accepted set (exact comparison; nulls pass)."""
    return _union(
        [
            df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("bad_value"))
            .agg(F.count("*").alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("bad_value").cast("string").alias("bad_value"),
                "rows",
            )
            for name, df, column, values in checks
        ]
    )


def value_ranges(checks: list[tuple[str, DataFrame, F.Column, str, float, float]]) -> DataFrame:
    """``(table, df, row_key, column, lo, hi)``: rows outside the inclusive range; nulls pass."""
    return _union(
        [
            df.where(F.col(column).isNotNull() & ~F.col(column).between(lo, hi)).select(
                F.lit(name).alias("table_name"),
                F.lit(column).alias("column_name"),
                key.alias("row_key"),
                F.col(column).cast("double").alias("value"),
            )
            for name, df, key, column, lo, hi in checks
        ]
    )


def element_key() -> F.Column:
    return F.concat(F.col("norad_cat_id").cast("string"), F.lit("@"), utc_iso_micros("epoch"))


def pair_key() -> F.Column:
    return F.concat(F.col("norad_a").cast("string"), F.lit("-"), F.col("norad_b").cast("string"))


def unique_combinations(checks: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Key combinations occurring more than once; null equals null.

    Nearly all keys differ, so hash tables would hold every one of them, twice over. With a
    text among its results, Spark aggregates sorted rows instead and holds one key at a time.
    """

    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    return _union(
        [
            df.groupBy(*cols)
            .agg(F.count("*").alias("occurrences"), F.min(F.lit(name)).alias("table_name"))
            .where(F.col("occurrences") > 1)
            .select(
                "table_name",
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[text(c) for c in cols]).alias("key_value"),
                "occurrences",
            )
            for name, df, cols in checks
        ]
    )


def history_contiguous(history: DataFrame) -> DataFrame:
    """Versions whose end is not, null-safely, the next version's start."""
    w = Window.partitionBy("norad_cat_id").orderBy("version")
    nxt = history.select(
        "norad_cat_id",
        "version",
        "valid_to",
        F.lead("version").over(w).alias("_next_version"),
        F.lead("valid_from").over(w).alias("next_valid_from"),
    )
    return nxt.where(
        (F.col("_next_version") == F.col("version") + 1)
        & ~F.col("valid_to").eqNullSafe(F.col("next_valid_from"))
    ).select("norad_cat_id", "version", "valid_to", "next_valid_from")


def perigee_above_apogee() -> F.Column:
    return F.col("perigee_km") > F.col("apogee_km") + F.lit(PERIGEE_TOLERANCE_KM)


def perigee_below_apogee(element_sets: DataFrame) -> DataFrame:
    return element_sets.where(perigee_above_apogee()).select("norad_cat_id", "epoch", "perigee_km", "apogee_km")


def catalogue_complete(satcat: DataFrame, min_rows: int = MIN_CATALOGUE_ROWS) -> DataFrame:
    """Row count of the newest catalogue snapshot against ``min_rows``."""
    per = satcat.groupBy("snapshot_at").agg(F.count("*").alias("rows"))
    newest = per.agg(F.max(F.struct("snapshot_at", "rows")).alias("_n"))
    rows = F.coalesce(F.col("_n.rows"), F.lit(0)).cast("long")
    return newest.select(
        F.col("_n.snapshot_at").alias("snapshot_at"),
        rows.alias("rows"),
        (rows >= F.lit(min_rows)).alias("passed"),
    )


def active_count_stable(
    gp_snapshots: DataFrame, group: str = "active", min_change_pct: float = MIN_ACTIVE_CHANGE_PCT
) -> DataFrame:
    """Newest two downloads of ``group``: passes unless it shrank by 10% or more."""
    per = (
        gp_snapshots.where(F.col("source_group") == group)
        .groupBy("snapshot_at")
        .agg(F.count("*").alias("n"))
    )
    last_two = per.orderBy(F.desc("snapshot_at")).limit(2)
    agg = last_two.agg(
        F.count("*").alias("k"),
        F.max_by("n", "snapshot_at").alias("latest"),
        F.min_by("n", "snapshot_at").alias("previous"),
    )
    two = F.col("k") == 2
    prev, latest = F.col("previous"), F.col("latest")
    change = F.try_divide((latest - prev) * F.lit(100.0), prev)
    return agg.select(
        F.when(two, prev).cast("long").alias("previous"),
        F.when(two, latest).cast("long").alias("latest"),
        F.when(two & (prev != 0), F.round(change, 2)).alias("change_pct"),
        F.when(two & (prev != 0), change > F.lit(min_change_pct)).otherwise(F.lit(True)).alias(
            "passed"
        ),
    )


def violations_by_row(df: DataFrame, table: str, checks: list[tuple[str, str, F.Column]]) -> DataFrame:
    """``(check_name, table_name, column_names, violations)`` of ``(check, columns, count)``, all in one aggregate."""
    counts = df.agg(*[count.cast("long").alias(f"n{i}") for i, (_, _, count) in enumerate(checks)])
    rows = [
        F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(columns).alias("column_names"), F.col(f"n{i}").alias("violations"))
        for i, (check, columns, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows)))


def by_check(report: DataFrame) -> DataFrame:
    """A report per table and column, summed to ``(check_name, severity, failures, passed)``."""
    return report.groupBy(F.regexp_replace("check_name", "^check_", "").alias("check_name"), "severity").agg(
        F.sum("violations").alias("failures"), F.every("passed").alias("passed")
    )


def publish_allowed(report: DataFrame) -> bool:
    """True when every error-severity check passed (warnings do not block)."""
    blocking = report.where((F.col("severity") == "error") & ~F.col("passed")).limit(1).count()
    return blocking == 0


# DuckDB statements of the checks, over the table statements they read.
def perigee_below_apogee_sql(element_sets_sql: str) -> str:
    return f"""
SELECT norad_cat_id, epoch, perigee_km, apogee_km FROM ({element_sets_sql}) AS e
WHERE perigee_km > apogee_km + 0.001
"""


def history_contiguous_sql(history_sql: str) -> str:
    return f"""
WITH h AS ({history_sql})
SELECT a.norad_cat_id, a.version, a.valid_to, b.valid_from AS next_valid_from
FROM h AS a JOIN h AS b ON a.norad_cat_id = b.norad_cat_id AND b.version = a.version + 1
WHERE a.valid_to IS DISTINCT FROM b.valid_from
"""


CATALOGUE_COMPLETE_SQL = """
WITH n AS (SELECT max(snapshot_at) AS s FROM satcat_snapshots)
SELECT n.s AS snapshot_at, (SELECT count(*) FROM satcat_snapshots WHERE snapshot_at = n.s) AS rows,
  (SELECT count(*) FROM satcat_snapshots WHERE snapshot_at = n.s) >= 60000 AS passed
FROM n
"""

ACTIVE_COUNT_STABLE_SQL = """
WITH c AS (
  SELECT snapshot_at, count(*) AS n FROM gp_snapshots WHERE source_group = 'active' GROUP BY 1
), t AS (SELECT * FROM c ORDER BY snapshot_at DESC LIMIT 2),
p AS (SELECT count(*) AS k, arg_max(n, snapshot_at) AS latest, arg_min(n, snapshot_at) AS previous FROM t)
SELECT CASE WHEN k = 2 THEN previous END AS previous, CASE WHEN k = 2 THEN latest END AS latest,
  CASE WHEN k = 2 AND previous <> 0 THEN round(100.0 * (latest - previous) / previous, 2) END AS change_pct,
  CASE WHEN k = 2 AND previous <> 0 THEN 100.0 * (latest - previous) / previous > -10 ELSE true END AS passed
FROM p
"""


PERIGEE_BELOW_APOGEE_SQL = perigee_below_apogee_sql(elements.ELEMENT_SETS_SQL)
HISTORY_CONTIGUOUS_SQL = history_contiguous_sql(catalogue.HISTORY_SQL)


def value_ranges_sql(element_sets_sql: str, named_sql: str) -> str:
    """DuckDB statement of the range check over element sets and named approaches."""
    key = "norad_cat_id::VARCHAR || '@' || strftime(timezone('UTC', epoch), '%Y-%m-%dT%H:%M:%S.%f')"
    pair = "norad_a::VARCHAR || '-' || norad_b::VARCHAR"
    parts = []
    for col, lo, hi in [("eccentricity", 0, 0.9999), ("inclination", 0, 180), ("mean_motion", 0.05, 17.5),
                        ("perigee_km", -200, 500000)]:
        parts.append(
            f"SELECT 'build_element_sets' AS table_name, '{col}' AS column_name, {key} AS row_key, "
            f"CAST({col} AS DOUBLE) AS value FROM e WHERE {col} IS NOT NULL AND NOT ({col} BETWEEN {lo} AND {hi})"
        )
    for col, lo, hi in [("miss_km", 0, 50), ("relative_speed_kms", 0, 22)]:
        parts.append(
            f"SELECT 'name_close_approaches', '{col}', {pair}, CAST({col} AS DOUBLE) FROM n "
            f"WHERE {col} IS NOT NULL AND NOT ({col} BETWEEN {lo} AND {hi})"
        )
    return f"WITH e AS ({element_sets_sql}), n AS ({named_sql})\n" + "\nUNION ALL\n".join(parts)


VALUE_RANGES_SQL = value_ranges_sql(elements.ELEMENT_SETS_SQL, screening.NAMED_APPROACHES_SQL)


# Statements of the key, null, code and combination checks.
UNIQUE_KEYS_SQL = f"""
SELECT 'build_catalogue_latest' AS table_name, norad_cat_id, count(*) AS occurrences
FROM ({catalogue.LATEST_SQL}) AS l WHERE norad_cat_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'build_object_dimension', norad_cat_id, count(*)
FROM ({marts.DIMENSION_SQL}) AS d WHERE norad_cat_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

NOT_NULL_SQL = f"""
SELECT * FROM (
  SELECT 'build_catalogue_latest' AS table_name, 'norad_cat_id' AS column_name,
    count(*) FILTER (WHERE norad_cat_id IS NULL) AS null_rows FROM ({catalogue.LATEST_SQL}) AS a
  UNION ALL SELECT 'build_object_dimension', 'norad_cat_id', count(*) FILTER (WHERE norad_cat_id IS NULL)
    FROM ({marts.DIMENSION_SQL}) AS b
  UNION ALL SELECT 'build_element_sets', 'norad_cat_id', count(*) FILTER (WHERE norad_cat_id IS NULL)
    FROM ({elements.ELEMENT_SETS_SQL}) AS c
  UNION ALL SELECT 'build_element_sets', 'epoch', count(*) FILTER (WHERE epoch IS NULL)
    FROM ({elements.ELEMENT_SETS_SQL}) AS d
  UNION ALL SELECT 'build_object_history', 'valid_from', count(*) FILTER (WHERE valid_from IS NULL)
    FROM ({catalogue.HISTORY_SQL}) AS e
  UNION ALL SELECT 'detect_manoeuvres', 'change_type', count(*) FILTER (WHERE change_type IS NULL)
    FROM ({elements.MANOEUVRES_SQL}) AS f
) WHERE null_rows > 0
"""

ACCEPTED_VALUES_SQL = f"""
SELECT 'build_catalogue_latest' AS table_name, 'object_type' AS column_name, object_type AS bad_value,
  count(*) AS rows
FROM ({catalogue.LATEST_SQL}) AS a
WHERE object_type IS NOT NULL AND object_type NOT IN ('PAY', 'R/B', 'DEB', 'UNK') GROUP BY 3
UNION ALL
SELECT 'build_object_dimension', 'orbit_regime', orbit_regime, count(*) FROM ({marts.DIMENSION_SQL}) AS b
WHERE orbit_regime IS NOT NULL AND orbit_regime NOT IN ('LEO', 'MEO', 'GEO', 'HEO', 'OTHER') GROUP BY 3
UNION ALL
SELECT 'detect_manoeuvres', 'change_type', change_type, count(*) FROM ({elements.MANOEUVRES_SQL}) AS c
WHERE change_type IS NOT NULL AND change_type NOT IN ('raise', 'lower', 'plane_change') GROUP BY 3
"""

UNIQUE_COMBINATIONS_SQL = f"""
SELECT 'build_catalogue_changes' AS table_name, 'norad_cat_id,snapshot_date' AS key_columns,
  norad_cat_id::VARCHAR || '|' || snapshot_date::VARCHAR AS key_value, count(*) AS occurrences
FROM ({catalogue.CHANGES_SQL}) AS a GROUP BY norad_cat_id, snapshot_date HAVING count(*) > 1
UNION ALL
SELECT 'build_object_history', 'norad_cat_id,version', norad_cat_id::VARCHAR || '|' || version::VARCHAR, count(*)
FROM ({catalogue.HISTORY_SQL}) AS b GROUP BY norad_cat_id, version HAVING count(*) > 1
UNION ALL
SELECT 'build_object_history', 'norad_cat_id,valid_from', norad_cat_id::VARCHAR || '|' || valid_from::VARCHAR, count(*)
FROM ({catalogue.HISTORY_SQL}) AS c GROUP BY norad_cat_id, valid_from HAVING count(*) > 1
UNION ALL
SELECT 'build_element_sets', 'norad_cat_id,epoch', norad_cat_id::VARCHAR || '|' || epoch::VARCHAR, count(*)
FROM ({elements.ELEMENT_SETS_SQL}) AS d GROUP BY norad_cat_id, epoch HAVING count(*) > 1
UNION ALL
SELECT 'build_orbit_population', 'snapshot_date,object_type,orbit_regime',
  coalesce(snapshot_date::VARCHAR, 'null') || '|' || coalesce(object_type, 'null') || '|' || coalesce(orbit_regime, 'null'),
  count(*)
FROM ({marts.POPULATION_SQL}) AS e GROUP BY snapshot_date, object_type, orbit_regime HAVING count(*) > 1
"""
