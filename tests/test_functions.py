import datetime as dt

from pyspark.sql import functions as F

from kessler.functions import orbit
from kessler.functions.time import parse_utc_epoch, utc_date, utc_hhmmss_z, utc_iso_micros
from kessler.operators import elements, feeds


def _one(spark, cols, schema):
    return spark.createDataFrame([cols], schema)


def test_orbit_size_anchors(spark):
    df = spark.createDataFrame([(1.0027379, 0.0), (15.48752789, 0.00068694)], "mean_motion double, eccentricity double")
    rows = elements.with_orbit_columns(df).collect()
    assert abs(rows[0]["semi_major_axis_km"] - 42164.0) < 2.0
    iss = rows[1]
    assert 380 < iss["perigee_km"] < iss["apogee_km"] < 450
    zero = elements.with_orbit_columns(_one(spark, (0.0, 0.1), "mean_motion double, eccentricity double")).first()
    assert zero["semi_major_axis_km"] is None and zero["period_min"] is None and zero["orbit_regime"] == "OTHER"


def test_regime_boundaries_and_size_classes(spark):
    cases = [
        (100.0, 300.0, 0.25, 90.0, "HEO"),
        (100.0, 1999.9, 0.1, 90.0, "LEO"),
        (35000.0, 36000.0, 0.0099, 1400.0, "GEO"),
        (35000.0, 36000.0, 0.01, 1480.0, "OTHER"),
        (2000.0, 35585.9, 0.0, 700.0, "MEO"),
        (None, None, None, None, "OTHER"),
    ]
    df = spark.createDataFrame(cases, "p double, a double, e double, t double, want string")
    got = df.select(orbit.orbit_regime("p", "a", "e", "t").alias("r"), "want").collect()
    assert all(r["r"] == r["want"] for r in got)
    sizes = spark.createDataFrame([(None,), (0.0999,), (0.1,), (0.999,), (1.0,)], "rcs double")
    assert [r[0] for r in sizes.select(orbit.size_class("rcs")).collect()] == ["unknown", "small", "medium", "medium", "large"]
    types = spark.createDataFrame([("PAY",), ("DEB",), ("R/B",), ("UNK",), (None,)], "t string")
    assert [r[0] for r in types.select(orbit.type_code("t")).collect()] == [0, 1, 2, 3, 3]


def test_feed_rounding(spark):
    df = spark.createDataFrame([(9.4937468e-05, 4.9995, 2.675), (-2.833567e-05, 1.0005, -0.5)], "b double, m double, h double")
    rows = df.select(
        feeds.significant("b", 5).alias("b"), orbit.round_half_up("m", 3).alias("m"),
        orbit.round_half_away("h", 0).alias("h"),
    ).collect()
    assert rows[0]["b"] == 9.4937e-05 and rows[1]["b"] == -2.8336e-05
    assert rows[0]["m"] == 5.0 and rows[0]["h"] == 3.0 and rows[1]["h"] == -1.0


def test_utc_helpers_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        df = spark.createDataFrame([("2026-11-04T23:59:59.000001",), ("2026-11-05T00:00:00",)], "s string")
        rows = df.select(
            utc_date(parse_utc_epoch("s")).cast("string").alias("d"),
            utc_iso_micros(parse_utc_epoch("s")).alias("iso"),
            utc_hhmmss_z(parse_utc_epoch("s")).alias("stamp"),
            F.unix_micros(parse_utc_epoch("s")).alias("us"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows[0]["d"] == "2026-11-04" and rows[1]["d"] == "2026-11-05"
    assert rows[0]["iso"] == "2026-11-04T23:59:59.000001" and rows[1]["stamp"] == "000000Z"
    assert rows[1]["us"] == int(dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
