"""Feed jobs: the orbit-message projection and the two published feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kessler.operators import elements, feeds
from kessler.plans import reports, warehouse
from kessler.sources.tables import TableSet


def omm_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each object's latest element set in upper-case orbit-message layout."""
    return feeds.omm_projection(elements.latest_from_snapshots(TableSet(spark, tables_dir).gp_snapshots))


def export_orbit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orbit feed rows: latest elements in feed precision with type code and owner."""
    latest = elements.latest_from_snapshots(TableSet(spark, tables_dir).gp_snapshots)
    return feeds.orbit_feed_rows(latest, warehouse.object_dimension(spark, tables_dir))


def orbit_feed_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header document of the orbit feed: snapshot, fields, types, counts, closest pairs."""
    return feeds.orbit_feed_header(
        reports.snapshot_time(spark, tables_dir),
        reports.headline_counts(spark, tables_dir),
        reports.top_close_approaches(spark, tables_dir, feeds.FEED_PAIRS),
    )


def publish_orbit_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the orbit feed: ``objects/`` as JSON lines and ``header/`` as one document."""
    rows = export_orbit_feed(spark, tables_dir)
    feeds.orbit_feed_lines(rows).select("line").write.mode("overwrite").text(f"{out_dir}/objects")
    orbit_feed_header(spark, tables_dir).coalesce(1).write.mode("overwrite").text(f"{out_dir}/header")


def export_statistics_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics feed as one JSON document."""
    return feeds.statistics_document(
        reports.snapshot_time(spark, tables_dir),
        reports.top_close_approaches(spark, tables_dir),
        reports.recent_reentries(spark, tables_dir),
        reports.lowest_perigees(spark, tables_dir),
        reports.manoeuvres_by_type(spark, tables_dir),
        reports.largest_manoeuvres(spark, tables_dir),
        reports.launch_series(spark, tables_dir),
        reports.top_owners(spark, tables_dir),
    )


def publish_statistics_feed(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    export_statistics_feed(spark, tables_dir).coalesce(1).write.mode("overwrite").text(f"{out_dir}/stats")


__all__ = [
    "omm_projection",
    "export_orbit_feed",
    "orbit_feed_header",
    "publish_orbit_feed",
    "export_statistics_feed",
    "publish_statistics_feed",
]
