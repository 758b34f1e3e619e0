"""What objects of unknown type probably are, learnt from those of known type."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessler.session import stored

TYPES = ["PAY", "DEB", "R/B"]
FOLDS = 3
ORBIT = ["inclination", "perigee_km", "apogee_km", "rcs_m2"]
BEHAVIOUR = ["mean_drag", "drag_spread", "motion_spread", "inclination_spread", "motion_trend"]


def behaviour(gp_snapshots: DataFrame) -> DataFrame:
    """How each object's element sets change: drag, and spread and trend of its orbit."""
    days = F.unix_micros("epoch") / 86_400e6
    return gp_snapshots.groupBy("norad_cat_id").agg(
        F.avg("bstar").alias("mean_drag"),
        F.stddev("bstar").alias("drag_spread"),
        F.stddev("mean_motion").alias("motion_spread"),
        F.stddev("inclination").alias("inclination_spread"),
        F.regr_slope("mean_motion", days).alias("motion_trend"),
    )


def _known(column: str) -> Column:
    """A value for trees to split on; missing ones lie below all others."""
    value = F.col(column).cast("double")
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), None).otherwise(value)


def predict_types(dimension: DataFrame, gp_snapshots: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(norad_cat_id, object_type, predicted_type, probability)`` of every tracked object in orbit.

    Orbit, radar cross-section and :func:`behaviour` are the evidence; names, status and
    download groups are not used. Objects are dealt to ``folds`` parts by id, and each part is
    judged by a forest that learnt from the others, so predictions for objects of known
    type show how far those for unknown ones can be trusted. Raises ``ValueError`` if a
    part has no objects of known type to learn from.
    """
    tracked = dimension.where("is_in_orbit and latest_epoch is not null").select("norad_cat_id", "object_type", *ORBIT)
    evidence = [F.coalesce(_known(c), F.lit(-1e9)).alias(c) for c in ORBIT + BEHAVIOUR]
    label = F.when(F.col("object_type").isin(TYPES), F.array_position(F.array(*map(F.lit, TYPES)), F.col("object_type")) - 1)
    rows = tracked.join(behaviour(gp_snapshots), "norad_cat_id", "left").select(
        "norad_cat_id",
        "object_type",
        label.cast("double").alias("label"),
        F.pmod(F.xxhash64("norad_cat_id"), F.lit(folds)).alias("fold"),
        *evidence,
    )
    rows = VectorAssembler(inputCols=ORBIT + BEHAVIOUR, outputCol="features").transform(stored(rows, "object-evidence"))
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=1)
    judged = []
    for fold in range(folds):
        known = rows.where((F.col("fold") != fold) & F.col("label").isNotNull())
        if known.isEmpty():
            raise ValueError("no objects of known type to learn from")
        judged.append(forest.fit(known).transform(rows.where(F.col("fold") == fold)))
    return reduce(DataFrame.union, judged).select(
        "norad_cat_id",
        "object_type",
        F.element_at(F.array(*map(F.lit, TYPES)), F.col("prediction").cast("int") + 1).alias("predicted_type"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
