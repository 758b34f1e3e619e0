"""Shares of shells and re-entry estimates on made-up orbits."""

import datetime as dt

import pytest

from kessler.operators import low_orbit

AT = dt.datetime(2026, 11, 4, tzinfo=dt.timezone.utc)


def test_shares_of_each_orbit_add_up(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        ("DEB", True, 300.0, 300.0),  # circular, at a shell's floor
        ("PAY", True, 410.0, 1990.0),
        ("DEB", True, 500.0, 500.0000000001),
        ("PAY", True, 100.0, 150.0),  # touches the next shell without staying in it
        ("PAY", False, 700.0, 710.0),
        *[("PAY", True, low, high) for low, high in ((None, 5.0), (nan, nan), (5.0, inf), (9.0, 8.0), (-6378.137, 900.0))],
    ]
    objects = spark.createDataFrame(rows, "object_type string, is_in_orbit boolean, perigee_km double, apogee_km double")
    shells = {r.shell_km: r for r in low_orbit.low_orbit_crowding(objects).collect()}
    assert sorted(shells) == list(range(0, 2000, 50))
    assert sum(r.expected_objects for r in shells.values()) == pytest.approx(4)
    assert sum(r.expected_debris for r in shells.values()) == pytest.approx(2)
    assert (shells[300].objects_crossing, shells[300].expected_objects, shells[250].objects_crossing) == (1, 1.0, 0)
    assert (shells[150].objects_crossing, shells[150].expected_objects) == (1, 0.0)


def test_outlook_of_sinking_steady_and_single_sets(spark):
    watch = spark.createDataFrame(
        [(1, 200.0, AT), (2, 200.0, AT), (3, 200.0, AT), (4, 119.0, AT), (5, 200.0, AT)],
        "norad_cat_id long, perigee_km double, latest_epoch timestamp",
    )
    heights = {1: [220.0, 210.0, 200.0], 2: [180.0, 190.0, 200.0], 3: [200.0], 4: [119.0]}
    sets = [(i, AT - dt.timedelta(days=n), h) for i, hs in heights.items() for n, h in enumerate(reversed(hs))]
    sets += [(1, AT - dt.timedelta(days=7, microseconds=1), 900.0), (3, AT - dt.timedelta(days=1), None)]
    element_sets = spark.createDataFrame(sets, "norad_cat_id long, epoch timestamp, perigee_km double")
    found = {r.norad_cat_id: tuple(r)[3:] for r in low_orbit.reentry_outlook(watch, element_sets).collect()}
    assert found[1] == pytest.approx((3, -10.0, 8.0))
    assert found[2][0] == 3 and found[2][1] == pytest.approx(10.0) and found[2][2] is None
    assert found[3] == (1, None, None) and found[4] == (1, None, 0.0) and found[5] == (0, None, None)
