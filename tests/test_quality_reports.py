import datetime as dt

import pytest
from pyspark.sql import functions as F

from kessler.operators import elements, quality, reports
from kessler.plans import quality as qjobs
from kessler.plans import reports as rjobs
from kessler.plans import warehouse
from kessler.schemas import GP_SNAPSHOTS, SATCAT_SNAPSHOTS
from tests.oracle import duck


@pytest.mark.parametrize(
    "job",
    [
        qjobs.check_unique_keys,
        qjobs.check_not_null,
        qjobs.check_accepted_values,
        qjobs.check_unique_combinations,
        qjobs.check_history_contiguous,
    ],
)
def test_table_checks_pass_on_built_tables(spark, odd_dir, job):
    assert job(spark, odd_dir).count() == 0


def test_planted_violations_are_caught(spark):
    t0 = dt.datetime(2026, 10, 7, tzinfo=dt.timezone.utc)
    row = (1, "X", "2020-001A", t0, 15.0, -0.1, 200.0, 0.0, 0.0, 0.0, 0, "U", 1, 1, 0.0, 0.0, 0.0, "g", t0, t0.date())
    gp = spark.createDataFrame([row], GP_SNAPSHOTS)
    sets = elements.build_element_sets(gp)
    assert quality.perigee_below_apogee(sets).count() == 1
    bad = quality.value_ranges(
        [("build_element_sets", sets, quality.element_key(), "eccentricity", 0.0, 0.9999),
         ("build_element_sets", sets, quality.element_key(), "inclination", 0.0, 180.0)]
    ).collect()
    assert {r["column_name"] for r in bad} == {"eccentricity", "inclination"}
    assert bad[0]["row_key"] == "1@2026-10-07T00:00:00.000000"
    dup = sets.unionByName(sets)
    assert quality.unique_keys({"t": dup}).first()["occurrences"] == 2
    av = quality.accepted_values([("t", sets.withColumn("orbit_regime", F.lit("leo")), "orbit_regime", ["LEO"])])
    assert av.first()["bad_value"] == "leo"


def test_snapshot_checks(spark, sf_mid):
    complete = qjobs.check_catalogue_complete(spark, sf_mid).first()
    con = duck(sf_mid)
    newest_rows = con.execute(
        "SELECT count(*) FROM satcat_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM satcat_snapshots)"
    ).fetchone()[0]
    assert complete["rows"] == newest_rows and complete["passed"] is False
    empty = spark.createDataFrame([], SATCAT_SNAPSHOTS)
    e = quality.catalogue_complete(empty).first()
    assert e["snapshot_at"] is None and e["rows"] == 0 and e["passed"] is False
    st = qjobs.check_active_count_stable(spark, sf_mid).first()
    prev, latest = con.execute(
        "SELECT arg_min(c, s), arg_max(c, s) FROM (SELECT snapshot_at s, count(*) c FROM gp_snapshots "
        "WHERE source_group = 'active' GROUP BY 1 ORDER BY 1 DESC LIMIT 2)"
    ).fetchone()
    assert (st["previous"], st["latest"]) == (prev, latest)
    assert st["passed"] == (100.0 * (latest - prev) / prev > -10.0)
    one = quality.active_count_stable(spark.createDataFrame([], GP_SNAPSHOTS)).first()
    assert one["passed"] is True and one["previous"] is None


def test_quality_report_and_gate(spark, sf_small):
    report = qjobs.run_quality_checks(spark, sf_small)
    names = {r["check_name"] for r in report.collect()}
    assert {"unique_keys", "catalogue_complete", "active_count_stable"} <= names
    # The small sample catalogue has far fewer than 60,000 rows, so publishing is blocked.
    assert quality.publish_allowed(report) is False


def test_reports_run_and_respect_limits(spark, sf_mid):
    assert rjobs.top_close_approaches(spark, sf_mid).count() <= 25
    assert rjobs.recent_reentries(spark, sf_mid).count() <= 40
    assert rjobs.top_owners(spark, sf_mid).count() <= 10
    hc = rjobs.headline_counts(spark, sf_mid).collect()
    assert len(hc) == 1
    snap = rjobs.snapshot_time(spark, sf_mid).first()
    con = duck(sf_mid)
    newest = con.execute("SELECT epoch_us(max(snapshot_at)) FROM gp_snapshots").fetchone()[0]
    assert int(snap["snapshot_at"].timestamp() * 1e6) == newest


def test_redundancy_matches_sql(spark, odd_dir):
    got = {r["source_group"]: r for r in rjobs.download_redundancy(spark, odd_dir).collect()}
    con = duck(odd_dir)
    rows = con.execute(
        "SELECT source_group, count(*), count(DISTINCT snapshot_at), count(DISTINCT norad_cat_id), "
        "count(DISTINCT (norad_cat_id, epoch)) FROM gp_snapshots GROUP BY 1"
    ).fetchall()
    distinct = dict(con.execute("SELECT source_group, count(*) FROM (SELECT DISTINCT * FROM gp_snapshots) GROUP BY 1").fetchall())
    for g, n, s, o, e in rows:
        r = got[g]
        assert (r["rows"], r["snapshots"], r["objects"], r["element_sets"]) == (n, s, o, e)
        assert r["repeated_rows"] == n - distinct[g]


def test_estimates(spark, sf_mid):
    est = {(r[0], r[1]): r[2] for r in rjobs.approx_objects_seen_per_day(spark, sf_mid).collect()}
    con = duck(sf_mid)
    exact = con.execute(
        "SELECT snapshot_date, source_group, count(DISTINCT norad_cat_id) FROM gp_snapshots GROUP BY 1, 2"
    ).fetchall()
    for d, g, n in exact:
        v = est[(d, g)]
        assert (v == n) if n < 100 else abs(v - n) <= 0.05 * n
    q = rjobs.approx_update_gap_quantiles(spark, sf_mid).collect()
    assert q and all(r["p50_hours"] <= r["p90_hours"] for r in q)


def test_trailing_week_views(spark, sf_mid):
    m = warehouse.manoeuvres(spark, sf_mid)
    s = warehouse.element_sets(spark, sf_mid)
    week = reports.trailing_manoeuvres(m, s)
    anchor = s.agg(F.max("epoch")).first()[0]
    assert week.where(F.col("epoch") < F.lit(anchor - dt.timedelta(days=7))).count() == 0
    by_type = {r["change_type"]: r["n"] for r in rjobs.manoeuvres_by_type(spark, sf_mid).collect()}
    assert sum(by_type.values()) == week.count()


def test_gate_opens_when_blocking_checks_pass_and_ignores_warnings(spark):
    # A made-up report.
    rows = [("check_a", "t", "x", 0, "error", True), ("check_a", "t", "y", 0, "error", True), ("check_b", "t", "x", 1, "warn", False)]
    columns = "check_name string, table_name string, column_names string, violations long, severity string, passed boolean"
    report = spark.createDataFrame(rows, columns)
    assert quality.publish_allowed(report) and quality.publish_allowed(quality.by_check(report))
    failed = report.union(spark.createDataFrame([("check_a", "u", "x", 3, "error", False)], columns))
    assert not quality.publish_allowed(failed)
    assert {(r.check_name, r.failures, r.passed) for r in quality.by_check(failed).collect()} == {("a", 3, False), ("b", 1, False)}


def test_checks_of_single_rows_share_one_scan(spark, sf_small, scratch_dir):
    # Made-up sets: one with a null id, an impossible eccentricity and its perigee above its apogee.
    good = warehouse.element_sets(spark, sf_small).where("eccentricity between 0 and 0.9 and perigee_km < apogee_km").limit(20)
    bad = good.limit(1).withColumns({"norad_cat_id": F.lit(None).cast("long"), "eccentricity": F.lit(2.0), "perigee_km": F.col("apogee_km") + 1})
    good.unionByName(bad).write.parquet(f"{scratch_dir}/sets")
    sets = spark.read.parquet(f"{scratch_dir}/sets")
    report = qjobs.report_by_column(
        {"build_element_sets": sets}, spark.createDataFrame([], GP_SNAPSHOTS), spark.createDataFrame([], SATCAT_SNAPSHOTS)
    )
    found = {(r.check_name, r.column_names): r.violations for r in report.collect()}
    assert found["check_not_null", "norad_cat_id"] == found["check_value_ranges", "eccentricity"] == 1
    assert found["check_perigee_below_apogee", "perigee_km"] == 1 and found["check_not_null", "epoch"] == 0
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    # Eight checks look at single rows, and one compares rows.
    assert len(found) == 10 and plan.count("Relation [") == 2


def test_repeated_keys_are_found_without_hash_tables_of_all_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "k long, v string")
    found = quality.unique_combinations([("t", df, ["k"]), ("t", df.distinct(), ["k", "v"])])
    assert {tuple(r) for r in found.collect()} == {("t", "k", "1", 2), ("t", "k", "null", 2)}
    counted = quality.unique_combinations([("t", df, ["k"])])
    assert "HashAggregate" not in counted._jdf.queryExecution().executedPlan().toString()
