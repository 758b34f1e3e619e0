"""Quality-check jobs over the warehouse tables built from a table folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.functions.orbit import OBJECT_TYPES, REGIMES
from kessler.operators import catalogue, elements, marts, quality, screening
from kessler.plans import screening as screening_jobs
from kessler.plans import warehouse
from kessler.session import stored
from kessler.sources.tables import TableSet


NOT_NULL = [
    ("build_catalogue_latest", "norad_cat_id"),
    ("build_object_dimension", "norad_cat_id"),
    ("build_element_sets", "norad_cat_id"),
    ("build_element_sets", "epoch"),
    ("build_object_history", "valid_from"),
    ("detect_manoeuvres", "change_type"),
]
ACCEPTED = [
    ("build_catalogue_latest", "object_type", OBJECT_TYPES),
    ("build_object_dimension", "orbit_regime", REGIMES),
    ("detect_manoeuvres", "change_type", elements.CHANGE_TYPES),
]
SET_RANGES = [
    ("eccentricity", 0.0, 0.9999),
    ("inclination", 0.0, 180.0),
    ("mean_motion", 0.05, 17.5),
    ("perigee_km", -200.0, 500000.0),
]
APPROACH_RANGES = [("miss_km", 0.0, 50.0), ("relative_speed_kms", 0.0, 22.0)]
COMBINATIONS = [
    ("build_catalogue_changes", ["norad_cat_id", "snapshot_date"]),
    ("build_object_history", ["norad_cat_id", "version"]),
    ("build_object_history", ["norad_cat_id", "valid_from"]),
    ("build_element_sets", ["norad_cat_id", "epoch"]),
    ("build_orbit_population", ["snapshot_date", "object_type", "orbit_regime"]),
]


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object ids occurring twice in the latest catalogue or the dimension."""
    return quality.unique_keys(
        {
            "build_catalogue_latest": warehouse.catalogue_latest(spark, tables_dir),
            "build_object_dimension": warehouse.object_dimension(spark, tables_dir),
        }
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts in columns that must always be filled."""
    sets = warehouse.element_sets(spark, tables_dir)
    return quality.not_null(
        [
            ("build_catalogue_latest", warehouse.catalogue_latest(spark, tables_dir), "norad_cat_id"),
            ("build_object_dimension", warehouse.object_dimension(spark, tables_dir), "norad_cat_id"),
            ("build_element_sets", sets, "norad_cat_id"),
            ("build_element_sets", sets, "epoch"),
            ("build_object_history", warehouse.object_history(spark, tables_dir), "valid_from"),
            ("detect_manoeuvres", warehouse.manoeuvres(spark, tables_dir), "change_type"),
        ]
    )


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded values outside their accepted sets."""
    return quality.accepted_values(
        [
            ("build_catalogue_latest", warehouse.catalogue_latest(spark, tables_dir), "object_type", OBJECT_TYPES),
            ("build_object_dimension", warehouse.object_dimension(spark, tables_dir), "orbit_regime", REGIMES),
            ("detect_manoeuvres", warehouse.manoeuvres(spark, tables_dir), "change_type", elements.CHANGE_TYPES),
        ]
    )


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physically implausible element-set and approach values."""
    sets = warehouse.element_sets(spark, tables_dir)
    named = screening_jobs.name_close_approaches(spark, tables_dir)
    ek, pk = quality.element_key(), quality.pair_key()
    return quality.value_ranges(
        [
            ("build_element_sets", sets, ek, "eccentricity", 0.0, 0.9999),
            ("build_element_sets", sets, ek, "inclination", 0.0, 180.0),
            ("build_element_sets", sets, ek, "mean_motion", 0.05, 17.5),
            ("build_element_sets", sets, ek, "perigee_km", -200.0, 500000.0),
            ("name_close_approaches", named, pk, "miss_km", 0.0, 50.0),
            ("name_close_approaches", named, pk, "relative_speed_kms", 0.0, 22.0),
        ]
    )


def check_unique_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated key combinations in the keyed warehouse tables."""
    hist = warehouse.object_history(spark, tables_dir)
    return quality.unique_combinations(
        [
            ("build_catalogue_changes", warehouse.catalogue_changes(spark, tables_dir), ["norad_cat_id", "snapshot_date"]),
            ("build_object_history", hist, ["norad_cat_id", "version"]),
            ("build_object_history", hist, ["norad_cat_id", "valid_from"]),
            ("build_element_sets", warehouse.element_sets(spark, tables_dir), ["norad_cat_id", "epoch"]),
            ("build_orbit_population", warehouse.orbit_population(spark, tables_dir), ["snapshot_date", "object_type", "orbit_regime"]),
        ]
    )


def check_history_contiguous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History versions that do not end where the next begins."""
    return quality.history_contiguous(warehouse.object_history(spark, tables_dir))


def check_perigee_below_apogee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element sets with perigee above apogee."""
    return quality.perigee_below_apogee(warehouse.element_sets(spark, tables_dir))


def check_catalogue_complete(
    spark: SparkSession, tables_dir: str, min_rows: int = quality.MIN_CATALOGUE_ROWS
) -> DataFrame:
    """Whether the newest catalogue snapshot has enough rows."""
    return quality.catalogue_complete(TableSet(spark, tables_dir).satcat_snapshots, min_rows)


def check_active_count_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the newest 'active' download shrank by 10% or more."""
    return quality.active_count_stable(TableSet(spark, tables_dir).gp_snapshots)


def checked_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The warehouse tables that checks read, each built once from those it depends on and stored."""
    t = TableSet(spark, tables_dir)
    latest = stored(catalogue.build_catalogue_latest(t.satcat_snapshots), "catalogue-latest")
    sets = stored(elements.build_element_sets(t.gp_snapshots), "element-sets")
    changes = stored(warehouse.catalogue_changes(spark, tables_dir), "catalogue-changes")
    approaches = screening.screen_state_vectors(t.state_vectors)
    built = {
        "build_object_dimension": marts.build_object_dimension(latest, elements.latest_element_sets(sets)),
        "build_object_history": catalogue.build_object_history(changes),
        "build_orbit_population": warehouse.orbit_population(spark, tables_dir),
        "detect_manoeuvres": elements.detect_manoeuvres(sets),
        "name_close_approaches": screening.name_pairs(approaches, latest),
    }
    return {
        "build_catalogue_latest": latest,
        "build_element_sets": sets,
        "build_catalogue_changes": changes,
    } | {name: stored(df, name.replace("_", "-")) for name, df in built.items()}


def run_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table and snapshot check, one row per check (see :func:`quality.publish_allowed`)."""
    return quality.by_check(quality_check_report(spark, tables_dir))


def quality_check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per check, table and column, with its violations (see :func:`report_by_column`)."""
    source = TableSet(spark, tables_dir)
    return report_by_column(checked_tables(spark, tables_dir), source.gp_snapshots, source.satcat_snapshots)


def report_by_column(t: dict[str, DataFrame], gp_snapshots: DataFrame, satcat_snapshots: DataFrame) -> DataFrame:
    """Every check over the named warehouse tables present and the snapshots.

    ``(check_name, table_name, column_names, violations, severity, passed)``. All checks
    that look at single rows share one pass over their table; only those that compare
    rows with each other read it again.
    """
    sets, history = "build_element_sets", "build_object_history"
    by_row = [("check_not_null", n, c, F.count_if(F.col(c).isNull())) for n, c in NOT_NULL]
    by_row += [("check_accepted_values", n, c, F.count_distinct(F.when(~F.col(c).isin(v), F.col(c)))) for n, c, v in ACCEPTED]
    by_row += [
        ("check_value_ranges", n, c, F.count_if(~F.col(c).between(low, high)))
        for n, c, low, high in [(sets, *r) for r in SET_RANGES] + [("name_close_approaches", *r) for r in APPROACH_RANGES]
    ]
    by_row.append(("check_perigee_below_apogee", sets, "perigee_km", F.count_if(quality.perigee_above_apogee())))
    found = [quality.violations_by_row(df, name, [(check, c, n) for check, table, c, n in by_row if table == name]) for name, df in t.items() if any(r[1] == name for r in by_row)]

    compared = [
        ("check_unique_keys", n, "norad_cat_id", lambda df, n=n: quality.unique_keys({n: df}))
        for n in ("build_catalogue_latest", "build_object_dimension")
    ]
    compared += [
        ("check_unique_combinations", n, ",".join(c), lambda df, n=n, c=c: quality.unique_combinations([(n, df, c)]))
        for n, c in COMBINATIONS
    ]
    compared += [
        ("check_history_contiguous", history, "valid_to", quality.history_contiguous),
        ("check_catalogue_complete", "satcat_snapshots", "snapshot_at", lambda df: quality.catalogue_complete(df).where("not passed")),
        ("check_active_count_stable", "gp_snapshots", "snapshot_at", lambda df: quality.active_count_stable(df).where("not passed")),
    ]
    t = t | {"satcat_snapshots": satcat_snapshots, "gp_snapshots": gp_snapshots}
    found += [
        quality.violations_by_row(violations(t[table]), table, [(check, columns, F.count("*"))])
        for check, table, columns, violations in compared
        if table in t
    ]
    warns = F.col("check_name") == "check_active_count_stable"
    return reduce(DataFrame.unionByName, found).select(
        "*", F.when(warns, "warn").otherwise("error").alias("severity"), (F.col("violations") == 0).alias("passed")
    )
