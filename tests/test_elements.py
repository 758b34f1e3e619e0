from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from kessler.operators import elements
from kessler.schemas import GP_SNAPSHOTS
from kessler.sources.tables import read_table
from tests.oracle import assert_same_rows, duck


def test_element_sets_match_sql(spark, sf_mid):
    gp = read_table(spark, sf_mid, "gp_snapshots")
    n = assert_same_rows(elements.build_element_sets(gp), duck(sf_mid), elements.ELEMENT_SETS_SQL)
    assert n > 0


def test_element_sets_on_odd_rows(spark, odd_dir):
    gp = read_table(spark, odd_dir, "gp_snapshots")
    assert_same_rows(elements.build_element_sets(gp), duck(odd_dir), elements.ELEMENT_SETS_SQL)


def test_manoeuvres_match_sql(spark, sf_mid):
    gp = read_table(spark, sf_mid, "gp_snapshots")
    sets = elements.build_element_sets(gp)
    out = elements.detect_manoeuvres(sets)
    n = assert_same_rows(out, duck(sf_mid), elements.MANOEUVRES_SQL)
    assert n > 0
    kinds = {r[0] for r in out.select("change_type").distinct().collect()}
    assert kinds <= set(elements.CHANGE_TYPES)


def test_manoeuvres_on_odd_rows(spark, odd_dir):
    gp = read_table(spark, odd_dir, "gp_snapshots")
    out = elements.detect_manoeuvres(elements.build_element_sets(gp))
    assert_same_rows(out, duck(odd_dir), elements.MANOEUVRES_SQL)


def _gp_row(norad, epoch, mm, incl=53.0, ecc=0.0001, snap=None, group="g"):
    return (
        norad, "OBJ", "2026-001A", epoch, mm, ecc, incl, 0.0, 0.0, 0.0, 0, "U", 999, 1,
        0.0, 0.0, 0.0, group, snap or epoch, (snap or epoch).date(),
    )


def test_manoeuvre_thresholds_and_buckets(spark):
    t0 = datetime(2026, 10, 7, 23, 0, tzinfo=timezone.utc)
    base = 15.06
    # A raise across a UTC-day boundary, a lowering, a plane change, a gap over
    # three days, and a tiny change that is no manoeuvre.
    a0 = 398600.4418 ** (1 / 3)
    rows = [
        _gp_row(1, t0, base),
        _gp_row(1, t0 + timedelta(hours=2), base * (1 - 1.5 * 2 / 6798.137)),
        _gp_row(2, t0, base),
        _gp_row(2, t0 + timedelta(days=1), base * (1 + 1.5 * 3 / 6798.137)),
        _gp_row(3, t0, base, incl=53.0),
        _gp_row(3, t0 + timedelta(days=1), base, incl=53.05),
        _gp_row(4, t0, base),
        _gp_row(4, t0 + timedelta(days=3, minutes=1), base * 0.99),
        _gp_row(5, t0, base),
        _gp_row(5, t0 + timedelta(days=1), base * (1 - 1e-6)),
        _gp_row(6, t0, 0.0),
        _gp_row(6, t0 + timedelta(days=1), base),
    ]
    assert a0 > 0
    gp = spark.createDataFrame(rows, GP_SNAPSHOTS)
    out = {
        r["norad_cat_id"]: r
        for r in elements.detect_manoeuvres(elements.build_element_sets(gp)).collect()
    }
    assert out[1]["change_type"] == "raise"
    assert abs(out[1]["delta_semi_major_axis_km"] - 2.0) < 0.1
    assert out[2]["change_type"] == "lower"
    assert out[3]["change_type"] == "plane_change"
    assert 4 not in out and 5 not in out and 6 not in out


def test_first_sighting_wins_and_span(spark):
    t0 = datetime(2026, 10, 7, 0, 0, tzinfo=timezone.utc)
    rows = [
        _gp_row(7, t0, 15.0, snap=t0 + timedelta(hours=12), group="b"),
        _gp_row(7, t0, 15.1, snap=t0 + timedelta(hours=6), group="b"),
        _gp_row(7, t0, 15.2, snap=t0 + timedelta(hours=6), group="a"),
        _gp_row(7, t0, 15.2, snap=t0 + timedelta(hours=6), group="a"),
    ]
    gp = spark.createDataFrame(rows, GP_SNAPSHOTS)
    (r,) = elements.build_element_sets(gp).collect()
    assert r["mean_motion"] == 15.2 and r["source_group"] == "a"
    assert r["first_seen_at"].hour in (6,) or r["first_seen_at"] < r["last_seen_at"]
    assert (r["last_seen_at"] - r["first_seen_at"]) == timedelta(hours=6)
    latest = elements.latest_element_sets(elements.build_element_sets(gp))
    assert latest.count() == 1
    assert set(elements.build_element_sets(gp).columns) == set(elements.COLUMNS)
    assert gp.select(F.count("*")).first()[0] == 4


def test_manoeuvre_job_with_narrow_sets_matches_sql(spark, sf_mid, odd_dir):
    from kessler.plans import warehouse

    for d in (sf_mid, odd_dir):
        assert_same_rows(warehouse.manoeuvres(spark, d), duck(d), elements.MANOEUVRES_SQL)


def test_latest_from_snapshots_equals_latest_of_all_sets(spark, odd_dir, sf_mid):
    from tests.oracle import spark_rows

    for d in (odd_dir, sf_mid):
        gp = read_table(spark, d, "gp_snapshots")
        a = sorted(spark_rows(elements.latest_from_snapshots(gp)), key=repr)
        b = sorted(spark_rows(elements.latest_element_sets(elements.build_element_sets(gp))), key=repr)
        assert a == b
