"""Encounter trends, fast encounters and the check report."""

from kessler.operators import screening
from kessler.operators.trends import CONJUNCTION_TREND_SQL
from kessler.plans import quality
from kessler.plans.screening import conjunction_trend
from tests.oracle import assert_same_rows, duck


def test_conjunction_trend_matches_sql(spark, sf_mid, odd_dir):
    for tables in (sf_mid, odd_dir):
        assert_same_rows(conjunction_trend(spark, tables), duck(tables), CONJUNCTION_TREND_SQL)


def test_pair_faster_than_the_grid_bound_is_found(spark):
    # Made-up head-on encounter at 24 km/s, 1 km apart, 9 s after the first instant.
    import datetime as dt

    at = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    rows = [(1, 0, at, 7000.0, -108.0, 0.0, 0.0, 12.0, 0.0, 0), (2, 0, at, 7001.0, 108.0, 0.0, 0.0, -12.0, 0.0, 0),
            (3, 0, at, 7000.0, -120.0, 900.0, 0.0, 12.5, 0.0, 0), (4, 0, at, 7001.0, 120.0, 900.0, 0.0, -12.5, 0.0, 0)]
    schema = "norad_cat_id long, step long, t timestamp, x double, y double, z double, vx double, vy double, vz double, error int"
    found = screening.screen_state_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.norad_a, r.norad_b, round(r.miss_km, 6), r.relative_speed_kms) for r in found) == [(1, 2, 1.0, 24.0), (3, 4, 1.0, 25.0)]


def test_one_row_per_check(spark, sf_small):
    rows = quality.quality_check_report(spark, sf_small).collect()
    assert len(rows) == len({(r.check_name, r.table_name, r.column_names) for r in rows}) == 26
    assert all(r.passed == (r.violations == 0) for r in rows)
    failed = {r.check_name for r in rows if not r.passed}
    assert "check_catalogue_complete" in failed
