"""The six-hourly refresh and the compacted, published copy of the warehouse.

Layout under a warehouse root::

    raw/                 gzip archive of usable downloads (+ _manifest)
    bronze/gp, bronze/satcat   rows ingested from downloads, by snapshot_date
    tables/, catalogue/  the warehouse tables, and which of their folders are current
    published/<stamp>    compacted copies and both feeds, made only when the checks pass
    unpublished/<stamp>  both feeds of a run that may not publish

The refresh ingests new downloads, then brings every table up to date:
incrementally where a stored table exists (element sets, latest catalogue,
change log, population) and by rebuild otherwise; it screens, runs the
checks, and publishes a compacted copy and the feeds when all blocking checks pass.
Readers see the tables of the last finished refresh until all of the next one's are written.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessler.functions.time import utc_date
from kessler.operators import catalogue, elements, feeds, marts, propagation, quality, reports, screening
from kessler.plans import incremental
from kessler.plans import ingest as ingest_jobs
from kessler.plans import quality as quality_jobs
from kessler.session import scratch_path, stored
from kessler.sources.tables import TableSet, read_snapshots
from kessler.sources.versions import TableStore

DEFAULT_LATE_DAY = dt.date(2026, 10, 14)
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Keys that order each table's compacted copy.
TABLE_KEYS = {
    "build_element_sets": ["norad_cat_id", "epoch"],
    "build_catalogue_latest": ["norad_cat_id"],
    "build_catalogue_changes": ["norad_cat_id", "snapshot_date"],
    "build_object_history": ["norad_cat_id", "version"],
    "build_object_dimension": ["norad_cat_id"],
    "detect_manoeuvres": ["norad_cat_id", "epoch"],
    "build_reentries": ["norad_cat_id"],
    "build_reentry_watch": ["norad_cat_id"],
    "build_orbit_population": ["snapshot_date", "object_type", "orbit_regime"],
    "build_launches_by_year": ["launch_year"],
    "build_owners_in_orbit": ["owner"],
    "name_close_approaches": ["norad_a", "norad_b"],
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)


class Warehouse(TableStore):
    """The tables and paths of one warehouse root."""

    def bronze(self, source: str) -> str:
        return f"{self.root}/bronze/{source}"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"


def _stored_file_bytes(spark: SparkSession, path: str) -> int:
    """Size of a stored table's files, also of one without rows."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getLength()


def build_history_tables(wh: Warehouse, gp: DataFrame, satcat: DataFrame, today, full: bool = False) -> list[tuple]:
    """Bring the tables that hold history, and the object dimension over them, up to date.

    Returns report rows. Nothing is committed yet.
    """
    out = []

    def extended(name: str, by: str, n: int, rows: DataFrame | None, status: str) -> None:
        if n:
            wh.replace_parts(name, rows, by)
        out.append(("tables", name, n, status, "incremental"))

    def built(name: str, rows: DataFrame, by: str | None = None) -> None:
        wh.write(name, rows, by)
        out.append(("tables", name, None, "built", "full"))

    name, day = "build_element_sets", incremental.ELEMENT_PARTITION
    if not full and wh.exists(name):
        sets = wh.read(name)
        newest = F.lit(sets.agg(F.max("last_seen_at")).first()[0]).cast("timestamp")
        extended(name, day, *incremental.merged_element_days(sets, incremental.new_snapshots(gp, newest)), "merged")
        late, taken = incremental.late_snapshots(gp, wh.read("element_downloads"), newest)
        wh.write("late_element_snapshots", late)
        wh.write("element_downloads", taken)
        out.append(("tables", "late_element_snapshots", wh.read("late_element_snapshots").count(), "put aside", "until a full refresh"))
    else:
        built(name, elements.build_element_sets(gp).withColumn(day, utc_date("epoch")), day)
        wh.write("element_downloads", incremental.downloads(gp))
        wh.write("late_element_snapshots", gp.limit(0))

    name = "build_catalogue_latest"
    if not full and wh.exists(name):
        wh.write(name, incremental.refresh_catalogue_latest(wh.read(name), satcat))
        out.append(("tables", name, None, "upserted", "incremental"))
    else:
        built(name, catalogue.build_catalogue_latest(satcat))

    name, day = "build_catalogue_changes", "snapshot_date"
    if not full and wh.exists(name):
        new = stored(catalogue.append_changes(wh.read(name), satcat, today), "new-changes")
        extended(name, day, new.count(), new, "appended")
    else:
        built(name, catalogue.build_catalogue_changes(satcat, today), day)

    name = "build_orbit_population"
    if not full and wh.exists(name):
        new = stored(marts.population_new_days(wh.read(name), satcat, today), "new-population")
        extended(name, day, new.count(), new, "appended")
    else:
        built(name, marts.build_orbit_population(satcat, today), day)

    wh.write("build_object_history", catalogue.build_object_history(wh.read("build_catalogue_changes")))
    latest_sets = elements.latest_element_sets(wh.read("build_element_sets").select(*elements.COLUMNS))
    wh.write("build_object_dimension", marts.build_object_dimension(wh.read("build_catalogue_latest"), latest_sets))
    return out


def build_tables(
    wh: Warehouse,
    gp: DataFrame,
    satcat: DataFrame,
    states: DataFrame | None,
    today,
    screen_start: dt.datetime | None = None,
    full: bool = False,
) -> list[tuple]:
    """Bring every warehouse table up to date and show all to readers at once; returns report rows.

    Close approaches come from ``states`` when given, otherwise from
    propagating each object's latest element set from ``screen_start``. With
    ``full`` nothing stored is reused, which takes in snapshots that landed too
    late for the incremental runs.
    """
    out = build_history_tables(wh, gp, satcat, today, full)
    sets = wh.read("build_element_sets").select(*elements.COLUMNS)
    dim = wh.read("build_object_dimension")
    wh.write("detect_manoeuvres", elements.detect_manoeuvres(sets))
    wh.write("build_reentries", marts.build_reentries(dim, wh.read("build_object_history")))
    wh.write("build_reentry_watch", marts.build_reentry_watch(dim))
    wh.write("build_launches_by_year", marts.build_launches_by_year(dim))
    wh.write("build_owners_in_orbit", marts.build_owners_in_orbit(dim))
    approaches = None
    if states is not None:
        hits = screening.close_hits(states)
        approaches = screening.closest_per_pair(hits)
        summary = screening.screening_summary(
            states, approaches, screening.co_moving_pairs(hits), screening.failed_objects(states)
        )
    elif screen_start is not None:
        approaches, summary = propagation.screen(elements.latest_element_sets(sets), screen_start)
    if approaches is not None:
        wh.write("screening_summary", summary)
        wh.write("close_approaches", approaches)
        wh.write("name_close_approaches", screening.name_pairs(wh.read("close_approaches"), dim))
    for name in [
        "build_object_history", "build_object_dimension", "detect_manoeuvres", "build_reentries",
        "build_reentry_watch", "build_launches_by_year", "build_owners_in_orbit", "name_close_approaches",
    ]:
        if wh.exists(name):
            out.append(("tables", name, None, "rebuilt", "full"))
    if approaches is not None:
        run = wh.read("screening_summary").first()
        fastest = f"fastest pair {run['fastest_kms']} km/s"
        out.append(("screening", "screening_summary", run["approaches"], "warned" if run["speed_warning"] else "passed", fastest))
    wh.commit(str(today))
    return out


def stored_checks(wh: Warehouse, gp: DataFrame, satcat: DataFrame) -> DataFrame:
    """The check report over the stored warehouse tables, a row per check, table and column."""
    t = {name: wh.read(name) for name in TABLE_KEYS if wh.exists(name)}
    return quality_jobs.report_by_column(t, gp, satcat)


def write_feeds(wh: Warehouse, dest: str) -> None:
    """Write both feeds from the stored tables.

    ``objects/`` has a JSON line per object and ``header/`` the document that goes
    with them; ``statistics/`` has the statistics document.
    """
    sets = wh.read("build_element_sets").select(*elements.COLUMNS)
    dimension, manoeuvres, named = (
        wh.read(n) for n in ("build_object_dimension", "detect_manoeuvres", "name_close_approaches")
    )
    taken, closest = reports.snapshot_time(sets), reports.top_close_approaches(named)
    rows = feeds.orbit_feed_rows(elements.latest_element_sets(sets), dimension)
    statistics = feeds.statistics_document(
        taken,
        closest,
        reports.recent_reentries(wh.read("build_reentries")),
        reports.lowest_perigees(wh.read("build_reentry_watch")),
        reports.manoeuvres_by_type(manoeuvres, sets),
        reports.largest_manoeuvres(manoeuvres, sets),
        reports.launch_series(wh.read("build_launches_by_year")),
        reports.top_owners(wh.read("build_owners_in_orbit")),
    )
    feeds.orbit_feed_lines(rows).select("line").write.text(f"{dest}/objects")
    feeds.orbit_feed_header(taken, reports.headline_counts(dimension, named), closest).coalesce(1).write.text(f"{dest}/header")
    statistics.coalesce(1).write.text(f"{dest}/statistics")


def compact_tables(wh: Warehouse, names: list[str], dest: str) -> DataFrame:
    """Copy tables to ``dest``, range-partitioned and sorted by key; report sizes.

    The copy is self-contained Parquet with the same columns, types and rows.
    """
    spark = wh.spark
    rows = []
    for name in names:
        df = wh.read(name)
        before = wh.stored_bytes(name)
        files = max(1, math.ceil(before / TARGET_FILE_BYTES))
        keys = TABLE_KEYS[name]
        target = f"{dest.rstrip('/')}/{name}"
        (
            df.repartitionByRange(files, *keys)
            .sortWithinPartitions(*keys)
            .write.mode("overwrite")
            .option("compression", "zstd")
            .parquet(target)
        )
        n_src = df.count()
        n_dst = spark.read.parquet(target).count()
        if n_src != n_dst:
            raise RuntimeError(f"compacted copy of {name} has {n_dst} rows, source {n_src}")
        rows.append((name, n_src, before, _stored_file_bytes(spark, target)))
    schema = "table_name string, row_count long, bytes_before long, bytes_after long"
    return spark.createDataFrame(rows, schema)


def refresh(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    today=catalogue.DEFAULT_TODAY,
    publish: bool = True,
    screen_from: str = "states",
    screen_start: dt.datetime | None = None,
    full: bool = False,
    fail_on_errors: bool = True,
) -> DataFrame:
    """One refresh over the captured downloads and snapshot tables of ``tables_dir``.

    ``screen_from`` is ``"states"`` (the state-vector table) or ``"elements"``
    (propagate the latest element sets from ``screen_start``, by default the
    current time in whole seconds). ``full`` rebuilds every table from all
    snapshots. A run in which downloads failed publishes nothing and raises
    :class:`~kessler.plans.ingest.IngestFailed` once everything is saved; without
    ``fail_on_errors`` only the report says so. ``publish=False`` writes no feeds either.
    """
    wh = Warehouse(spark, root)
    t = TableSet(spark, tables_dir)
    report, failures = [], []
    for name, ingest in (
        ("gp", lambda path: ingest_jobs.ingest_element_downloads(spark, t.payloads, wh.raw, path)),
        ("satcat", lambda path: ingest_jobs.ingest_catalogue_downloads(spark, t.payloads, t.satcat_snapshots, wh.raw, path)),
    ):
        try:
            rows = ingest(wh.bronze(name)).agg(F.sum("rows_written")).first()[0]
            report.append(("ingest", f"bronze {name}", rows, "written", None))
        except ingest_jobs.IngestFailed as failed:
            failures.append(str(failed))
            report.append(("ingest", f"bronze {name}", None, "failed", str(failed)))
    must_fail = bool(failures) and fail_on_errors

    gp = read_snapshots(spark, [f"{tables_dir}/gp_snapshots.parquet", wh.bronze("gp")], "gp_snapshots")
    satcat = read_snapshots(spark, [f"{tables_dir}/satcat_snapshots.parquet", wh.bronze("satcat")], "satcat_snapshots")
    if screen_from == "elements":
        start = screen_start or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        report += build_tables(wh, gp, satcat, None, today, start, full)
    else:
        report += build_tables(wh, gp, satcat, t.state_vectors, today, full=full)

    checks = stored_checks(wh, gp, satcat).checkpoint()
    allowed = quality.publish_allowed(checks)
    for r in checks.collect():
        detail = f"{r['severity']}: {r['check_name']} on {r['column_names']}"
        report.append(("checks", r["table_name"], r["violations"], "passed" if r["passed"] else "failed", detail))
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    if publish and allowed and not must_fail:
        dest = f"{wh.root}/published/{stamp}"
        sizes = compact_tables(wh, [n for n in TABLE_KEYS if wh.exists(n)], dest)
        for r in sizes.collect():
            report.append(("publish", r["table_name"], r["row_count"], "published", f"{r['bytes_before']}->{r['bytes_after']} bytes"))
        write_feeds(wh, f"{dest}/feeds")
        report.append(("publish", "feeds", None, "published", f"{dest}/feeds"))
    elif publish:
        write_feeds(wh, f"{wh.root}/unpublished/{stamp}/feeds")
        report.append(("publish", None, None, "skipped", "downloads failed" if allowed else "blocking checks failed"))
    else:
        report.append(("publish", None, None, "skipped", "disabled"))
    if must_fail:
        raise ingest_jobs.IngestFailed("; ".join(failures))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one refresh into a fresh warehouse under the shared checkpoint folder."""
    return refresh(spark, tables_dir, scratch_path(spark, "warehouse"), fail_on_errors=False)


def full_refresh(
    spark: SparkSession, tables_dir: str, late_day=DEFAULT_LATE_DAY, today=catalogue.DEFAULT_TODAY
) -> DataFrame:
    """Take in a day of snapshots that landed too late for the incremental runs.

    The stored tables are first built without the snapshots of ``late_day``, then all
    are rebuilt from everything. Returns for each incrementally kept table its rows
    before and after, and how many keys came and went.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    t = TableSet(spark, tables_dir)
    on_time = utc_date("snapshot_at") != F.lit(late_day)
    build_tables(wh, t.gp_snapshots.where(on_time), t.satcat_snapshots.where(on_time), None, today)
    names = ["build_element_sets", "build_catalogue_latest", "build_catalogue_changes", "build_orbit_population"]
    before = {n: stored(wh.read(n).select(*TABLE_KEYS[n]), "keys") for n in names}
    build_tables(wh, t.gp_snapshots, t.satcat_snapshots, None, today, full=True)
    rows = []
    for name in names:
        old, new = before[name], wh.read(name).select(*TABLE_KEYS[name])
        rows.append((name, old.count(), new.count(), new.subtract(old).count(), old.subtract(new).count()))
    return spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_after long, keys_added long, keys_removed long"
    )


def compact_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the warehouse tables, then copy each to a new self-contained location.

    The copy is made whatever the checks say; it is marked published (a
    ``_PUBLISHED`` file) only when every blocking check passes.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    t = TableSet(spark, tables_dir)
    build_tables(wh, t.gp_snapshots, t.satcat_snapshots, t.state_vectors, catalogue.DEFAULT_TODAY)
    dest = f"{wh.root}/compacted"
    sizes = compact_tables(wh, list(TABLE_KEYS), dest)
    if quality.publish_allowed(stored_checks(wh, t.gp_snapshots, t.satcat_snapshots)):
        spark.createDataFrame([(dest,)], "published string").coalesce(1).write.mode("overwrite").text(
            f"{dest}/_PUBLISHED"
        )
    return sizes
