"""Report jobs: the published lists, trailing-week views, headline figures, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kessler.functions.time import utc_timestamp_literal
from kessler.operators import elements, reports
from kessler.plans import screening as screening_jobs
from kessler.plans import warehouse
from kessler.sources.tables import TableSet

DEFAULT_NOW = "2026-11-05 00:00:00"


def top_close_approaches(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The closest predicted approaches with both objects named."""
    return reports.top_close_approaches(screening_jobs.name_close_approaches(spark, tables_dir), k)


def recent_reentries(spark: SparkSession, tables_dir: str, k: int = 40) -> DataFrame:
    """Re-entries of the week ending at the newest decay date."""
    return reports.recent_reentries(warehouse.reentries(spark, tables_dir), k)


def lowest_perigees(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Watch-list objects with the lowest perigees."""
    return reports.lowest_perigees(warehouse.reentry_watch(spark, tables_dir), k)


def largest_manoeuvres(spark: SparkSession, tables_dir: str, k: int = 12) -> DataFrame:
    """The trailing week's largest orbit changes."""
    return reports.largest_manoeuvres(
        warehouse.manoeuvres(spark, tables_dir), TableSet(spark, tables_dir).gp_snapshots, k
    )


def top_owners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Owners with the most objects in orbit."""
    return reports.top_owners(warehouse.owners_in_orbit(spark, tables_dir), k)


def launch_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly launch series from 1957."""
    return reports.launch_series(warehouse.launches_by_year(spark, tables_dir))


def manoeuvres_this_week(spark: SparkSession, tables_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Manoeuvres in the week before ``now`` (UTC)."""
    return reports.manoeuvres_this_week(
        warehouse.manoeuvres(spark, tables_dir), utc_timestamp_literal(now)
    )


def manoeuvres_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trailing week's manoeuvres counted by type."""
    return reports.manoeuvres_by_type(
        warehouse.manoeuvres(spark, tables_dir), TableSet(spark, tables_dir).gp_snapshots
    )


def headline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects in orbit by type and the number of close pairs."""
    return reports.headline_counts(
        warehouse.catalogued_objects(spark, tables_dir),
        screening_jobs.name_close_approaches(spark, tables_dir),
    )


def snapshot_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time the published data describes."""
    return reports.snapshot_time(TableSet(spark, tables_dir).gp_snapshots, "snapshot_at")


def manoeuvres_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manoeuvres and manoeuvring objects per owner and type."""
    return reports.manoeuvres_by_owner(
        warehouse.manoeuvres(spark, tables_dir), warehouse.catalogued_objects(spark, tables_dir)
    )


def tracking_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-orbit objects whose newest element set is too old to screen, or missing."""
    return reports.tracking_staleness(
        warehouse.object_dimension(spark, tables_dir), snapshot_time(spark, tables_dir)
    )


def download_redundancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each group's download volume is re-sent or repeated."""
    return reports.download_redundancy(TableSet(spark, tables_dir).gp_snapshots)


def approx_objects_seen_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct objects per day and group."""
    return reports.approx_objects_seen_per_day(TableSet(spark, tables_dir).gp_snapshots)


def approx_update_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile hours between element sets per object type."""
    gp = TableSet(spark, tables_dir).gp_snapshots
    return reports.approx_update_gap_quantiles(
        elements.build_element_sets(gp, needed=[]), warehouse.catalogued_objects(spark, tables_dir)
    )
