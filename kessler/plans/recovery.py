"""A rehearsal of the refresh: week after week, with one run stopped between two table writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessler.functions.time import utc_timestamp_literal
from kessler.plans.refresh import Warehouse, build_history_tables
from kessler.session import scratch_path
from kessler.sources.tables import TableSet

REFRESH_DAYS = [dt.date(2026, 10, 14), dt.date(2026, 10, 21), dt.date(2026, 10, 28), dt.date(2026, 11, 5)]
STOPPED_DAY = dt.date(2026, 10, 28)
STOP_AFTER = 4

HISTORY_TABLES = [
    "build_element_sets", "build_catalogue_latest", "build_catalogue_changes",
    "build_object_history", "build_orbit_population", "build_object_dimension",
]


class Stopped(RuntimeError):
    """Raised in place of a table write."""


class StoppingWarehouse(Warehouse):
    """A warehouse whose run stops after so many table writes."""

    def __init__(self, spark: SparkSession, root: str, stop_after: int):
        super().__init__(spark, root)
        self.writes_left = stop_after

    def _written(self, name: str, df: DataFrame, by: str | None) -> list[str]:
        if not self.writes_left:
            raise Stopped(f"stopped before {name}")
        self.writes_left -= 1
        return super()._written(name, df, by)


def refresh_history(spark: SparkSession, root: str, tables_dir: str, day: dt.date, stop_after: int | None = None) -> None:
    """Refresh the history tables from the snapshots before ``day``, and show them to readers unless stopped."""
    t, before = TableSet(spark, tables_dir), utc_timestamp_literal(f"{day} 00:00:00")
    wh = Warehouse(spark, root) if stop_after is None else StoppingWarehouse(spark, root, stop_after)
    gp, satcat = (df.where(F.col("snapshot_at") < before) for df in (t.gp_snapshots, t.satcat_snapshots))
    build_history_tables(wh, gp, satcat, day)
    wh.commit(str(day))


def stopped_refresh_recovery(
    spark: SparkSession, tables_dir: str, days: list[dt.date] = REFRESH_DAYS, stopped: dt.date = STOPPED_DAY, stop_after: int = STOP_AFTER
) -> DataFrame:
    """What readers find after each of several refreshes, of which one stops halfway.

    One row per refresh and table: ``refresh_at``, the refresh whose state readers see
    (``state_of``) and the table's rows.
    """
    root, seen = scratch_path(spark, "warehouse"), []
    for day in days:
        try:
            refresh_history(spark, root, tables_dir, day, stop_after if day == stopped else None)
        except Stopped:
            pass  # the stop that is rehearsed here; readers go on with the state before
        readers = Warehouse(spark, root)
        seen += [(str(day), name, readers.state, readers.read(name).count()) for name in HISTORY_TABLES if readers.exists(name)]
    rows = spark.createDataFrame(seen, "refresh_at string, table_name string, state_of string, rows long")
    return rows.withColumns({c: F.to_timestamp(F.concat(c, F.lit("T00:00:00Z"))) for c in ("refresh_at", "state_of")})
