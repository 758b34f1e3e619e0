"""Close-approach screening over state vectors.

Pipeline: mask failed objects, find pairs per time step with a grid equi-join,
refine each to its linear closest approach, drop pairs that move together, and keep
each pair's closest hit.

Pair search. Two objects can only meet within half a step if they are no farther apart
than the threshold plus what they cover in that time. Objects are therefore sorted into
speed levels, each with a grid of cubes twice as wide as its fastest objects can reach.
Every state is at home in one cube of its own level and looks into the few cubes of each
level that its reach touches. So slow objects keep a fine grid however fast others are,
and pairs of any speed are found. An unordered pair meets exactly once: within a level
the state in the earlier cube looks, within a cube the one with the smaller id, and
between two levels the states of one of them.

The join is a plain equi-join on (step, level, cube), planned by Catalyst as a sort-merge
join with adaptive skew splitting for crowded cubes; no Cartesian product is formed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.functions.time import MICROS_PER_SECOND
from kessler.operators import marts
from kessler.session import stored

THRESHOLD_KM = 5.0
STEP_S = 20.0
SPEED_BOUND_KMS = 22.0
CO_MOVING_KMS = 0.01
BLOCK_STEPS = 90

# Bits per packed cube coordinate: +-2^20 cubes of 225 km reach 2.4e8 km.
_CUBE_BITS = 21
_CUBE_BIAS = 1 << (_CUBE_BITS - 1)

# Cube side as a multiple of the largest reach within a level. A state then touches at
# most two cubes along each axis, and about 4.5 in all, its own included.
CUBE_FACTOR = 2.0

# Level 0 holds speeds up to this, and every further level up to twice the one before:
# high orbits, low orbits, and whatever is faster.
SLOWEST_LEVEL_KMS = 4.0

_AXES = ("x", "y", "z")
_STATE = ("x", "y", "z", "vx", "vy", "vz")


def search_radius_km(
    threshold_km: float = THRESHOLD_KM,
    step_s: float = STEP_S,
    speed_bound_kms: float = SPEED_BOUND_KMS,
) -> float:
    return threshold_km + speed_bound_kms * step_s / 2.0


def _finite(c: str) -> Column:
    return ~F.isnan(F.col(c)) & (F.abs(F.col(c)) < F.lit(float("inf")))


def failed_objects(states: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """Objects with a non-zero error: first error step, its code, and the block start."""
    errs = states.where(F.col("error") != 0)
    agg = errs.groupBy("norad_cat_id").agg(F.min(F.struct("step", "error")).alias("_f"))
    first = F.col("_f.step")
    return agg.select(
        "norad_cat_id",
        first.alias("first_error_step"),
        F.col("_f.error").alias("error"),
        (F.floor(first / F.lit(block_steps)) * F.lit(block_steps)).cast("long").alias(
            "dropped_from_step"
        ),
    )


def before_failure(rows: DataFrame, failed: DataFrame) -> DataFrame:
    """``rows`` with a ``step`` before the one from which their object is dropped.

    The failure table has one row per failed object; the join is left to
    adaptive execution, which broadcasts it only when measured small.
    """
    kept = rows.join(failed.select("norad_cat_id", "dropped_from_step"), "norad_cat_id", "left").where(
        F.col("dropped_from_step").isNull() | (F.col("step") < F.col("dropped_from_step"))
    )
    return kept.drop("dropped_from_step")


def usable_states(states: DataFrame, block_steps: int = BLOCK_STEPS) -> DataFrame:
    """States kept for screening: before the object's failed block, with a finite position."""
    kept = before_failure(states, failed_objects(states, block_steps))
    return kept.where(_finite("x") & _finite("y") & _finite("z"))


def _pack(cx: Column, cy: Column, cz: Column) -> Column:
    """One number for a cube; a cube with a greater number comes later in order of x, y, z."""

    def part(c: Column) -> Column:
        return (c + F.lit(_CUBE_BIAS)).cast("long")

    return F.shiftleft(part(cx), 2 * _CUBE_BITS) + F.shiftleft(part(cy), _CUBE_BITS) + part(cz)


def _cube(side: Column) -> Column:
    return _pack(*[F.floor(F.col(a) / side) for a in _AXES])


def _meet(home: DataFrame, looking: DataFrame, near: Column) -> DataFrame:
    """Pairs of states ``h_*`` and ``p_*`` that share a cube and are ``near``, the smaller id as ``a``.

    Both sides grow with objects and steps, so neither is broadcast.
    """
    met = home.join(looking.hint("merge"), ["step", "level", "cube"]).where(
        (~F.col("own_cube") | (F.col("h_id") < F.col("p_id"))) & (F.col("h_id") != F.col("p_id")) & near
    )
    first = F.col("h_id") < F.col("p_id")
    return met.select(
        "step",
        "t",
        F.least("h_id", "p_id").alias("norad_a"),
        F.greatest("h_id", "p_id").alias("norad_b"),
        *[F.when(first, F.col(f"h_{c}")).otherwise(F.col(f"p_{c}")).alias(f"a{c}") for c in _STATE],
        *[F.when(first, F.col(f"p_{c}")).otherwise(F.col(f"h_{c}")).alias(f"b{c}") for c in _STATE],
    )


def _at_home(states: DataFrame) -> DataFrame:
    """``states`` with ``level`` and ``side``, each in its own cube."""
    return states.select(
        "step", "level", _cube(F.col("side")).alias("cube"), "t", F.col("norad_cat_id").alias("h_id"), *[F.col(c).alias(f"h_{c}") for c in _STATE]
    )


def _looking(states: DataFrame) -> DataFrame:
    """``states`` once for every cube of ``target`` (level, side) that they look into, up to ``reach``.

    In its own level a state looks into its own cube and later ones only.
    """
    side, own_level = F.col("target.side"), F.col("target.level") == F.col("level")
    spans = [F.sequence(F.floor((F.col(a) - F.col("reach")) / side), F.floor((F.col(a) + F.col("reach")) / side)) for a in _AXES]
    cubes = states.withColumn("own", _cube(side)).withColumn("cx", F.explode(spans[0]))
    cubes = cubes.withColumn("cy", F.explode(spans[1])).withColumn("cz", F.explode(spans[2]))
    cube = _pack(F.col("cx"), F.col("cy"), F.col("cz"))
    return cubes.where(~own_level | (cube >= F.col("own"))).select(
        "step",
        F.col("target.level").alias("level"),
        cube.alias("cube"),
        (own_level & (cube == F.col("own"))).alias("own_cube"),
        F.col("norad_cat_id").alias("p_id"),
        *[F.col(c).alias(f"p_{c}") for c in _STATE],
    )


def _squared(columns: tuple[str, ...]) -> Column:
    return sum((F.col(f"h_{c}") - F.col(f"p_{c}")) * (F.col(f"h_{c}") - F.col(f"p_{c}")) for c in columns)


def candidate_pairs(states: DataFrame, radius_km: float) -> DataFrame:
    """Per step, all unordered pairs within ``radius_km`` with both states attached.

    Output columns: ``step, t, norad_a, norad_b`` and ``ax..avz``, ``bx..bvz``
    (``norad_a < norad_b``).
    """
    r = float(radius_km)
    placed = states.select("norad_cat_id", "step", "t", *_STATE, F.lit(0).alias("level"), F.lit(CUBE_FACTOR * r).alias("side"))
    looking = placed.select("*", F.struct("level", "side").alias("target"), F.lit(r * (1.0 + 1e-9)).alias("reach"))
    return _meet(_at_home(placed), _looking(looking), _squared(_AXES) <= F.lit(r * r))


def _level_top(level: int) -> float:
    return SLOWEST_LEVEL_KMS * 2.0**level


def _looks(counts: dict[int, int], half_step: float, threshold_km: float, radius_km: float = math.inf) -> dict[int, list[tuple[int, float]]]:
    """For each speed level the levels that its states look into, with the side of their cubes.

    Of two levels, the one whose states would look into fewer cubes altogether does it.
    """
    side = {level: CUBE_FACTOR * min(threshold_km + 2 * _level_top(level) * half_step, radius_km) for level in counts}

    def cubes(own: int, other: int) -> float:
        reach = min(threshold_km + (_level_top(own) + _level_top(other)) * half_step, radius_km)
        return counts[own] * (1 + 2 * reach / side[other]) ** 3

    looks = {level: [(level, side[level])] for level in counts}
    for low in counts:
        for high in counts:
            if low < high:
                own, other = (low, high) if cubes(low, high) <= cubes(high, low) else (high, low)
                looks[own].append((other, side[other]))
    return looks


def approaching_pairs(
    states: DataFrame, step_s: float = STEP_S, threshold_km: float = THRESHOLD_KM, radius_km: float = math.inf
) -> DataFrame:
    """All pairs within ``radius_km`` that can pass within the threshold half a step from each instant, at any speed.

    Same columns as :func:`candidate_pairs`. ``states`` is read three times, so it should be
    a stored table. A state without a finite velocity has no closest approach and is left out.
    """
    half = step_s / 2.0
    speed = F.sqrt(F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy") + F.col("vz") * F.col("vz"))
    moving = states.select("norad_cat_id", "step", "t", *_STATE, speed.alias("speed")).where(_finite("speed"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.col("speed") / SLOWEST_LEVEL_KMS))).cast("int")
    levelled = moving.withColumn("level", F.coalesce(level, F.lit(0)))
    looks = _looks({r.level: r.n for r in levelled.groupBy("level").agg(F.count("*").alias("n")).collect()}, half, threshold_km, radius_km)
    # One row for each speed level, of which there are a handful.
    side, targets = F.lit(None).cast("double"), F.lit(None)
    for own, found in looks.items():
        into = [F.struct(F.lit(other).alias("level"), F.lit(s).alias("side"), F.lit(_level_top(other)).alias("top")) for other, s in found]
        side = F.when(F.col("level") == own, F.lit(found[0][1])).otherwise(side)
        targets = F.when(F.col("level") == own, F.array(*into)).otherwise(targets)
    if not looks:
        return candidate_pairs(states, threshold_km)
    reach = F.least(F.lit(threshold_km) + (F.col("speed") + F.col("target.top")) * half, F.lit(radius_km)) * (1.0 + 1e-9)
    looking = levelled.withColumn("target", F.explode(targets)).withColumn("reach", reach)
    meeting = F.lit(threshold_km) + F.sqrt(_squared(_STATE[3:])) * half
    near = (_squared(_AXES) <= F.lit(radius_km * radius_km)) & (_squared(_AXES) <= meeting * meeting * (1.0 + 1e-9))
    return _meet(_at_home(levelled.withColumn("side", side)), _looking(looking), near)


def _relative(pairs: DataFrame) -> DataFrame:
    cols = {}
    for c in ("x", "y", "z"):
        cols[f"r{c}"] = F.col(f"b{c}") - F.col(f"a{c}")
        cols[f"w{c}"] = F.col(f"bv{c}") - F.col(f"av{c}")
    return pairs.select("step", "t", "norad_a", "norad_b", *[v.alias(k) for k, v in cols.items()])


def find_candidate_pairs(states: DataFrame, radius_km: float) -> DataFrame:
    """``(step, norad_a, norad_b, dr_km, dv_kms)`` for pairs within the search radius."""
    rel = _relative(candidate_pairs(states, radius_km))
    dr = F.sqrt(F.col("rx") ** 2 + F.col("ry") ** 2 + F.col("rz") ** 2)
    dv = F.sqrt(F.col("wx") ** 2 + F.col("wy") ** 2 + F.col("wz") ** 2)
    return rel.select("step", "norad_a", "norad_b", dr.alias("dr_km"), dv.alias("dv_kms"))


def refine(pairs: DataFrame, step_s: float = STEP_S, threshold_km: float = THRESHOLD_KM) -> DataFrame:
    """Linear closest approach within half a step of each candidate; hits under the threshold."""
    rel = _relative(pairs)
    rx, ry, rz, wx, wy, wz = (F.col(c) for c in ("rx", "ry", "rz", "wx", "wy", "wz"))
    rw = rx * wx + ry * wy + rz * wz
    ww = wx * wx + wy * wy + wz * wz
    half = F.lit(step_s / 2.0)
    tstar = F.when(ww == 0, F.lit(0.0)).otherwise(F.greatest(-half, F.least(half, -rw / ww)))
    with_t = rel.withColumn("tstar", tstar)
    ts = F.col("tstar")
    mx, my, mz = rx + wx * ts, ry + wy * ts, rz + wz * ts
    miss = F.sqrt(mx * mx + my * my + mz * mz)
    tca = F.timestamp_micros(
        F.unix_micros("t") + F.floor(ts * F.lit(float(MICROS_PER_SECOND))).cast("long")
    )
    return with_t.select(
        "step",
        "norad_a",
        "norad_b",
        tca.alias("tca"),
        miss.alias("miss_km"),
        F.sqrt(ww).alias("relative_speed_kms"),
    ).where(F.col("miss_km") < F.lit(threshold_km))


def refine_closest_approach(
    states: DataFrame,
    step_s: float = STEP_S,
    threshold_km: float = THRESHOLD_KM,
    speed_bound_kms: float = SPEED_BOUND_KMS,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Hits per step among the pairs of :func:`find_candidate_pairs`, co-moving pairs included.

    Most of those pairs are too slow to meet in half a step, so only the others are looked at.
    """
    radius = search_radius_km(threshold_km, step_s, speed_bound_kms)
    usable = stored(usable_states(states, block_steps).select("norad_cat_id", "step", "t", *_STATE), "usable-states")
    return refine(approaching_pairs(usable, step_s, threshold_km, radius), step_s, threshold_km)


def close_hits(
    states: DataFrame, step_s: float = STEP_S, threshold_km: float = THRESHOLD_KM, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """All hits per step and pair at any relative speed, co-moving pairs included.

    Usable states are stored once for the pair search, and so are the hits.
    """
    usable = stored(usable_states(states, block_steps).select("norad_cat_id", "step", "t", *_STATE), "usable-states")
    return stored(refine(approaching_pairs(usable, step_s, threshold_km), step_s, threshold_km), "hits")


def co_moving_pairs(hits: DataFrame, co_moving_kms: float = CO_MOVING_KMS) -> DataFrame:
    """Pairs with at least one hit slower than ``co_moving_kms``."""
    slow = hits.where(F.col("relative_speed_kms") < F.lit(co_moving_kms))
    return slow.groupBy("norad_a", "norad_b").agg(
        F.count("*").alias("co_moving_steps"), F.min("miss_km").alias("min_miss_km")
    )


def closest_per_pair(hits: DataFrame, co_moving_kms: float = CO_MOVING_KMS) -> DataFrame:
    """Each non-co-moving pair's least-miss hit, earliest step on ties.

    One partially aggregated shuffle by pair; a pair has at most one row per
    step, so no group grows with the data.
    """
    agg = hits.groupBy("norad_a", "norad_b").agg(
        F.min(F.struct("miss_km", "step", "tca", "relative_speed_kms")).alias("_b"),
        F.max((F.col("relative_speed_kms") < F.lit(co_moving_kms)).cast("int")).alias("_slow"),
    )
    return agg.where(F.col("_slow") == 0).select(
        "norad_a",
        "norad_b",
        F.col("_b.step").alias("step"),
        F.col("_b.tca").alias("tca"),
        F.col("_b.miss_km").alias("miss_km"),
        F.col("_b.relative_speed_kms").alias("relative_speed_kms"),
    )


def screen_state_vectors(states: DataFrame, **params) -> DataFrame:
    """Closest approach of every pair passing within the threshold."""
    co = params.pop("co_moving_kms", CO_MOVING_KMS)
    return closest_per_pair(close_hits(states, **params), co)


def screening_summary(
    states: DataFrame, approaches: DataFrame, co_moving: DataFrame, failed: DataFrame
) -> DataFrame:
    """One row: screened, skipped, co-moving pairs, approaches, closest miss, fastest pair."""
    one = approaches.agg(
        F.count("*").alias("approaches"),
        F.min("miss_km").alias("closest_miss_km"),
        F.max("relative_speed_kms").alias("fastest_kms"),
    ).select(
        "*",
        states.agg(F.count_distinct("norad_cat_id")).scalar().alias("objects"),
        failed.agg(F.count("*")).scalar().alias("skipped"),
        co_moving.agg(F.count("*")).scalar().alias("co_moving"),
    )
    return one.select(
        (F.col("objects") - F.col("skipped")).alias("screened"),
        "skipped",
        "co_moving",
        "approaches",
        "closest_miss_km",
        "fastest_kms",
        F.coalesce(F.col("fastest_kms") > F.lit(SPEED_BOUND_KMS), F.lit(False)).alias(
            "speed_warning"
        ),
    )


def name_pairs(approaches: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach name, type and owner of both objects; uncatalogued sides stay null."""
    d = dimension.select("norad_cat_id", "object_name", "object_type", "owner")
    a = d.select(
        F.col("norad_cat_id").alias("norad_a"),
        F.col("object_name").alias("object_a"),
        F.col("object_type").alias("type_a"),
        F.col("owner").alias("owner_a"),
    )
    b = d.select(
        F.col("norad_cat_id").alias("norad_b"),
        F.col("object_name").alias("object_b"),
        F.col("object_type").alias("type_b"),
        F.col("owner").alias("owner_b"),
    )
    return (
        approaches.join(a, "norad_a", "left")
        .join(b, "norad_b", "left")
        .select(
            "norad_a", "norad_b", "tca", "miss_km", "relative_speed_kms",
            "object_a", "type_a", "owner_a", "object_b", "type_b", "owner_b",
        )
    )


def by_owner_pair(named: DataFrame) -> DataFrame:
    """Approaches per unordered owner pair; a null owner sorts after any text."""
    a, b = F.col("owner_a"), F.col("owner_b")
    one_null = a.isNull() | b.isNull()
    o1 = F.least(a, b)
    o2 = F.when(one_null, F.lit(None).cast("string")).otherwise(F.greatest(a, b))
    return named.groupBy(o1.alias("owner_1"), o2.alias("owner_2")).agg(
        F.count("*").alias("pairs"),
        F.min("miss_km").alias("closest_miss_km"),
        F.max("relative_speed_kms").alias("fastest_kms"),
    )


def _pairs_sql(near: str) -> str:
    return f"""
usable AS (
  SELECT s.* FROM state_vectors s
  LEFT JOIN (SELECT norad_cat_id, 90 * floor(min(step) / 90) AS dropped_from
             FROM state_vectors WHERE error <> 0 GROUP BY 1) f USING (norad_cat_id)
  WHERE (f.dropped_from IS NULL OR s.step < f.dropped_from)
    AND isfinite(s.x) AND isfinite(s.y) AND isfinite(s.z)
), pairs AS (
  SELECT a.step, a.t, a.norad_cat_id AS norad_a, b.norad_cat_id AS norad_b,
    b.x - a.x AS rx, b.y - a.y AS ry, b.z - a.z AS rz,
    b.vx - a.vx AS wx, b.vy - a.vy AS wy, b.vz - a.vz AS wz
  FROM usable a JOIN usable b ON a.step = b.step AND a.norad_cat_id < b.norad_cat_id
  WHERE {near}
)"""


_CANDIDATE_SQL = _pairs_sql(
    "(b.x - a.x) * (b.x - a.x) + (b.y - a.y) * (b.y - a.y) + (b.z - a.z) * (b.z - a.z) <= 225.0 * 225.0"
)

# Brute-force DuckDB statements: every pair of states per step, no grid.
MASK_SQL = """
SELECT norad_cat_id, min(step) AS first_error_step, arg_min(error, step) AS error,
  CAST(90 * floor(min(step) / 90) AS BIGINT) AS dropped_from_step
FROM state_vectors WHERE error <> 0 GROUP BY 1
"""

CANDIDATES_SQL = f"""
WITH {_CANDIDATE_SQL}
SELECT step, norad_a, norad_b, sqrt(rx * rx + ry * ry + rz * rz) AS dr_km,
  sqrt(wx * wx + wy * wy + wz * wz) AS dv_kms
FROM pairs
"""


def _hits_sql(pairs_sql: str) -> str:
    return f"""
WITH {pairs_sql},
timed AS (
  SELECT *, rx * wx + ry * wy + rz * wz AS rw, wx * wx + wy * wy + wz * wz AS ww FROM pairs
), solved AS (
  SELECT *, CASE WHEN ww = 0 THEN 0.0 ELSE greatest(-10.0, least(10.0, -rw / ww)) END AS ts
  FROM timed
), missed AS (
  SELECT step, norad_a, norad_b,
    timezone('UTC', make_timestamp(epoch_us(t) + CAST(floor(ts * 1000000) AS BIGINT))) AS tca,
    sqrt((rx + wx * ts) * (rx + wx * ts) + (ry + wy * ts) * (ry + wy * ts)
      + (rz + wz * ts) * (rz + wz * ts)) AS miss_km,
    sqrt(ww) AS relative_speed_kms
  FROM solved
)
SELECT * FROM missed WHERE miss_km < 5.0
"""


HITS_SQL = _hits_sql(_CANDIDATE_SQL)
ANY_SPEED_HITS_SQL = _hits_sql(_pairs_sql("true"))

CO_MOVING_SQL = f"""
WITH hits AS ({HITS_SQL})
SELECT norad_a, norad_b, count(*) AS co_moving_steps, min(miss_km) AS min_miss_km
FROM hits WHERE relative_speed_kms < 0.01 GROUP BY 1, 2
"""

APPROACHES_SQL = f"""
WITH hits AS ({ANY_SPEED_HITS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY norad_a, norad_b ORDER BY miss_km, step) AS rn,
    bool_or(relative_speed_kms < 0.01) OVER (PARTITION BY norad_a, norad_b) AS slow
  FROM hits
)
SELECT norad_a, norad_b, step, tca, miss_km, relative_speed_kms FROM ranked
WHERE rn = 1 AND NOT slow
"""


def named_approaches_sql(dimension_sql: str) -> str:
    """DuckDB statement of the named approaches over a dimension statement."""
    return f"""
WITH a AS ({APPROACHES_SQL}), d AS ({dimension_sql})
SELECT a.norad_a, a.norad_b, a.tca, a.miss_km, a.relative_speed_kms,
  da.object_name AS object_a, da.object_type AS type_a, da.owner AS owner_a,
  db.object_name AS object_b, db.object_type AS type_b, db.owner AS owner_b
FROM a LEFT JOIN d AS da ON da.norad_cat_id = a.norad_a LEFT JOIN d AS db ON db.norad_cat_id = a.norad_b
"""


def owner_pairs_sql(dimension_sql: str) -> str:
    return f"""
WITH n AS ({named_approaches_sql(dimension_sql)}),
o AS (
  SELECT CASE WHEN owner_a IS NULL THEN owner_b WHEN owner_b IS NULL THEN owner_a
              WHEN owner_a <= owner_b THEN owner_a ELSE owner_b END AS owner_1,
         CASE WHEN owner_a IS NULL OR owner_b IS NULL THEN NULL
              WHEN owner_a <= owner_b THEN owner_b ELSE owner_a END AS owner_2,
         miss_km, relative_speed_kms
  FROM n
)
SELECT owner_1, owner_2, count(*) AS pairs, min(miss_km) AS closest_miss_km,
  max(relative_speed_kms) AS fastest_kms
FROM o GROUP BY 1, 2
"""


def top_approaches_sql(dimension_sql: str, k: int = 25) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY miss_km, norad_a, norad_b) AS INTEGER) AS rank,
  epoch_us(tca) // 1000 AS tca_ms,
  floor(miss_km * 1000 + 0.5) / 1000 AS miss_km,
  floor(relative_speed_kms * 100 + 0.5) / 100 AS speed_kms,
  norad_a, object_a, type_a, owner_a, norad_b, object_b, type_b, owner_b
FROM ({named_approaches_sql(dimension_sql)}) AS n
ORDER BY miss_km, norad_a, norad_b LIMIT {int(k)}
"""


SUMMARY_SQL = f"""
WITH f AS ({MASK_SQL}), a AS ({APPROACHES_SQL}), c AS ({CO_MOVING_SQL})
SELECT (SELECT count(DISTINCT norad_cat_id) FROM state_vectors) - (SELECT count(*) FROM f) AS screened,
  (SELECT count(*) FROM f) AS skipped,
  (SELECT count(*) FROM c) AS co_moving,
  (SELECT count(*) FROM a) AS approaches,
  (SELECT min(miss_km) FROM a) AS closest_miss_km,
  (SELECT max(relative_speed_kms) FROM a) AS fastest_kms,
  coalesce((SELECT max(relative_speed_kms) FROM a) > 22, false) AS speed_warning
"""


# Statements with the warehouse defaults.
NAMED_APPROACHES_SQL = named_approaches_sql(marts.DIMENSION_SQL)
OWNER_PAIRS_SQL = owner_pairs_sql(marts.DIMENSION_SQL)
TOP_APPROACHES_SQL = top_approaches_sql(marts.DIMENSION_SQL)

