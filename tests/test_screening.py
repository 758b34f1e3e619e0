import datetime as dt
import math
import random

from pyspark.sql import functions as F

from kessler.operators import screening
from kessler.plans import screening as jobs
from kessler.schemas import STATE_VECTORS
from tests.oracle import assert_same_rows, duck

T0 = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)


def test_against_brute_force_sql(spark, sf_mid):
    for d in (sf_mid,):
        con = duck(d)
        assert_same_rows(jobs.mask_failed_propagation(spark, d), con, screening.MASK_SQL)
        assert assert_same_rows(jobs.find_candidate_pairs(spark, d), con, screening.CANDIDATES_SQL) > 0
        assert_same_rows(jobs.refine_closest_approach(spark, d), con, screening.HITS_SQL)
        assert_same_rows(jobs.co_moving_pairs(spark, d), con, screening.CO_MOVING_SQL)
        assert_same_rows(jobs.screen_state_vectors(spark, d), con, screening.APPROACHES_SQL)


def _state(norad, step, pos, vel, error=0):
    return (norad, step, T0 + dt.timedelta(seconds=20 * step), *pos, *vel, error)


def test_grid_join_equals_brute_force_on_cell_borders(spark):
    # Points on cube borders, at negative coordinates, stacked at one spot,
    # and spread so that pairs straddle every kind of neighbouring cube.
    rng = random.Random(7)
    r = screening.search_radius_km()
    rows = []
    norad = 0
    for step in range(3):
        for _ in range(120):
            norad += 1
            base = [rng.choice([-2, -1, 0, 1]) * r + rng.choice([0.0, rng.uniform(-r, r)]) for _ in range(3)]
            rows.append(_state(norad % 60 + 1, step, base, [rng.uniform(-1, 1) for _ in range(3)]))
        rows.append(_state(1000, step, [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]))
        rows.append(_state(1001, step, [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]))
        # Exactly one radius apart across cube faces, and diagonally across an edge.
        rows.append(_state(2000, step, [r, -3 * r, 5.0], [0.0, 0.0, 0.0]))
        rows.append(_state(2001, step, [2 * r, -3 * r, 5.0], [0.0, 0.0, 0.0]))
        rows.append(_state(2002, step, [-2 * r + 1.0, 2 * r - 1.0, -7.0], [0.0, 0.0, 0.0]))
        rows.append(_state(2003, step, [-2 * r - 1.0, 2 * r + 1.0, -7.0], [0.0, 0.0, 0.0]))
    # Keep one row per (object, step).
    uniq = {}
    for row in rows:
        uniq[(row[0], row[1])] = row
    df = spark.createDataFrame(list(uniq.values()), STATE_VECTORS)
    got = {
        (x["step"], x["norad_a"], x["norad_b"])
        for x in screening.find_candidate_pairs(df, r).collect()
    }
    want = set()
    vals = list(uniq.values())
    for a in vals:
        for b in vals:
            if a[1] == b[1] and a[0] < b[0]:
                d = math.dist(a[3:6], b[3:6])
                if d <= r:
                    want.add((a[1], a[0], b[0]))
    assert got == want
    assert (0, 1000, 1001) in got and (1, 2000, 2001) in got and (2, 2002, 2003) in got


def test_plan_has_no_cartesian_product(spark):
    df = spark.createDataFrame([_state(1, 0, [0.0, 0.0, 0.0], [1.0, 0.0, 0.0])], STATE_VECTORS)
    plan = screening.find_candidate_pairs(df, 225.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # The state join grows with objects x steps, so it must stay a shuffle join.
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_masking_co_moving_and_closest(spark):
    rows = []
    for step in range(200):
        t = 20.0 * step
        # Crossing pair: closest at step 100 (t = 2000 s), 1 km apart.
        rows.append(_state(1, step, [7.0 * (t - 2000.0), 0.0, 0.0], [7.0, 0.0, 0.0]))
        rows.append(_state(2, step, [0.0, 7.0 * (t - 2000.0), 1.0], [0.0, 7.0, 0.0]))
        # Co-moving pair, 0.5 km apart.
        rows.append(_state(3, step, [5000.0, 0.0, 0.0], [0.0, 0.0, 0.001]))
        rows.append(_state(4, step, [5000.5, 0.0, 0.0], [0.0, 0.0, 0.0]))
        # Object 5 sits next to 1's crossing point but fails at step 95, so
        # it is dropped from step 90 on; the hit before then stays.
        err = 1 if step >= 95 else 0
        pos = [7.0 * (t - 1400.0), 2.0, 0.0] if err == 0 else [float("nan")] * 3
        rows.append(_state(5, step, pos, [7.0, 0.0, 0.0], err))
    # An isolated non-finite row with no error only drops that step.
    rows.append(_state(6, 0, [float("nan"), 0.0, 0.0], [0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, STATE_VECTORS)
    fails = screening.failed_objects(df).collect()
    assert [(r["norad_cat_id"], r["first_error_step"], r["dropped_from_step"]) for r in fails] == [(5, 95, 90)]
    out = {(r["norad_a"], r["norad_b"]): r for r in screening.screen_state_vectors(df).collect()}
    assert (3, 4) not in out
    hit = out[(1, 2)]
    assert hit["step"] == 100 and abs(hit["miss_km"] - 1.0) < 1e-9
    assert abs(hit["relative_speed_kms"] - 7.0 * math.sqrt(2)) < 1e-9
    hits = screening.refine_closest_approach(df)
    co = screening.co_moving_pairs(hits).collect()
    assert [(r["norad_a"], r["norad_b"]) for r in co] == [(3, 4)]
    summary = screening.screening_summary(
        df, screening.closest_per_pair(hits), screening.co_moving_pairs(hits), screening.failed_objects(df)
    ).first()
    assert summary["screened"] == 5 and summary["skipped"] == 1 and summary["co_moving"] == 1
    assert summary["speed_warning"] is False


def test_owner_pair_is_symmetric(spark):
    rows = [(1, 2, T0, 1.0, 7.0, "A", "PAY", "US", "B", "DEB", None),
            (3, 4, T0, 2.0, 8.0, "C", "PAY", None, "D", "DEB", "US"),
            (5, 6, T0, 3.0, 9.0, "E", "PAY", "PRC", "F", "DEB", "US")]
    cols = ["norad_a", "norad_b", "tca", "miss_km", "relative_speed_kms", "object_a", "type_a",
            "owner_a", "object_b", "type_b", "owner_b"]
    df = spark.createDataFrame(rows, cols)
    swapped = df.select(
        F.col("norad_b").alias("norad_a"), F.col("norad_a").alias("norad_b"), "tca", "miss_km",
        "relative_speed_kms", F.col("object_b").alias("object_a"), F.col("type_b").alias("type_a"),
        F.col("owner_b").alias("owner_a"), F.col("object_a").alias("object_b"),
        F.col("type_a").alias("type_b"), F.col("owner_a").alias("owner_b"),
    )
    a = sorted(map(tuple, screening.by_owner_pair(df).collect()), key=str)
    b = sorted(map(tuple, screening.by_owner_pair(swapped).collect()), key=str)
    assert a == b
    assert ("PRC", "US", 1, 3.0, 9.0) in a and ("US", None, 2, 1.0, 8.0) in a


def test_pairs_of_any_speed_equal_brute_force(spark):
    # Made-up states from standing still to far faster than any orbit, near cube borders too.
    rng = random.Random(11)
    rows = []
    for step in range(3):
        for norad in range(1, 160):
            speed = rng.choice([0.0, 3.0, 4.0, 7.6, 7.6, 8.0, 10.5, 24.0, 200.0])
            a, b = rng.uniform(0, 2 * math.pi), rng.uniform(-1, 1)
            way = [speed * math.cos(a) * math.sqrt(1 - b * b), speed * math.sin(a) * math.sqrt(1 - b * b), speed * b]
            at = [rng.choice([-330.0, 0.0, 330.0, rng.uniform(-900, 900)]) for _ in range(3)]
            rows.append(_state(norad, step, at, way))
        rows.append(_state(500, step, [0.0, 0.0, 0.0], [float("nan"), 0.0, 0.0]))
    df = spark.createDataFrame(rows, STATE_VECTORS)
    got = {(r.step, r.norad_a, r.norad_b): r.miss_km for r in screening.close_hits(df).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[1] == b[1] and a[0] < b[0] and a[6] == a[6] and b[6] == b[6]:
                r, w = [[q - p for p, q in zip(a[i : i + 3], b[i : i + 3])] for i in (3, 6)]
                ww = sum(x * x for x in w)
                t = max(-10.0, min(10.0, -sum(x * y for x, y in zip(r, w)) / ww)) if ww else 0.0
                miss = math.hypot(*[x + y * t for x, y in zip(r, w)])
                if miss < 5:
                    want[a[1], a[0], b[0]] = miss
    assert got.keys() == want.keys() and len(want) > 20
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_fast_pair_is_screened_but_no_candidate(spark):
    # Closing at 24 km/s, 230 km apart at the instant and 1 km at the closest.
    rows = [_state(1, 0, [-115.0, 0.0, 0.0], [12.0, 0.0, 0.0]), _state(2, 0, [115.0, 1.0, 0.0], [-12.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, STATE_VECTORS)
    (hit,) = screening.screen_state_vectors(df).collect()
    assert abs(hit.miss_km - 1.0) < 1e-9 and abs(hit.relative_speed_kms - 24.0) < 1e-9
    assert screening.refine_closest_approach(df).count() == 0
    hits = screening.close_hits(df)
    summary = screening.screening_summary(df, screening.closest_per_pair(hits), screening.co_moving_pairs(hits), screening.failed_objects(df))
    assert summary.first().speed_warning is True


def test_rare_speeds_look_into_common_grids():
    looks = screening._looks({0: 10, 1: 100_000, 2: 5}, 10.0, 5.0)
    assert [level for level, _ in looks[1]] == [1]
    assert {level for level, _ in looks[0]} >= {0, 1} and {level for level, _ in looks[2]} >= {1, 2}


def test_co_moving_search_looks_only_as_far_as_slow_pairs_can_be(spark, scratch_dir, monkeypatch):
    rows = [
        # Made-up states: 1 and 2 drift together from beyond the threshold, 3 stays near them, 4 crosses fast.
        _state(1, 0, [7000.0, 0.0, 0.0], [0.0, 7.5, 0.0]),
        _state(2, 0, [7005.05, 0.0, 0.0], [-0.009, 7.5, 0.0]),
        _state(3, 0, [7000.0, 90.0, 0.0], [0.0, 7.5, 0.0]),
        _state(4, 0, [7000.0, 0.0, 50.0], [0.0, 7.5, -7.0]),
    ]
    spark.createDataFrame(rows, STATE_VECTORS).write.parquet(f"{scratch_dir}/state_vectors.parquet")
    compared = []

    def counted(pairs, *args, refine=screening.refine):
        compared.append(pairs.count())
        return refine(pairs, *args)

    monkeypatch.setattr(screening, "refine", counted)
    assert [(r["norad_a"], r["norad_b"]) for r in jobs.co_moving_pairs(spark, scratch_dir).collect()] == [(1, 2)]
    assert {(r["norad_a"], r["norad_b"]) for r in jobs.refine_closest_approach(spark, scratch_dir).collect()} == {(1, 2), (1, 4), (2, 4)}
    assert compared == [1, 3]
