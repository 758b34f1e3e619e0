"""Screening jobs over the state-vector table and their named, summarised forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kessler.operators import forecasts, ground, screening, trends
from kessler.plans import warehouse
from kessler.sources.tables import TableSet, table_path


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(spark, tables_dir).state_vectors


def mask_failed_propagation(spark: SparkSession, tables_dir: str, block_steps: int = 90) -> DataFrame:
    """Failed objects and the step from which their states are ignored."""
    return screening.failed_objects(_states(spark, tables_dir), block_steps)


def find_candidate_pairs(
    spark: SparkSession,
    tables_dir: str,
    threshold_km: float = screening.THRESHOLD_KM,
    step_s: float = screening.STEP_S,
    speed_bound_kms: float = screening.SPEED_BOUND_KMS,
) -> DataFrame:
    """Per step, unordered pairs within the padded search radius."""
    usable = screening.usable_states(_states(spark, tables_dir))
    radius = screening.search_radius_km(threshold_km, step_s, speed_bound_kms)
    return screening.find_candidate_pairs(usable, radius)


def refine_closest_approach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every step's linearly refined hit under the threshold."""
    return screening.refine_closest_approach(_states(spark, tables_dir))


def co_moving_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs moving together, excluded from approach results."""
    # Partners that drift apart this slowly are within the threshold at every step, or nearly.
    hits = screening.refine_closest_approach(_states(spark, tables_dir), speed_bound_kms=screening.CO_MOVING_KMS)
    return screening.co_moving_pairs(hits)


def screen_state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closest approach of each pair passing within 5 km."""
    return screening.screen_state_vectors(_states(spark, tables_dir))


def screening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the screening of the state-vector table."""
    states = _states(spark, tables_dir)
    hits = screening.close_hits(states)
    return screening.screening_summary(
        states,
        screening.closest_per_pair(hits),
        screening.co_moving_pairs(hits),
        screening.failed_objects(states),
    )


def name_close_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened approaches with both objects' name, type and owner."""
    return screening.name_pairs(
        screen_state_vectors(spark, tables_dir), warehouse.catalogued_objects(spark, tables_dir)
    )


def close_approaches_by_owner_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approaches summarised per pair of owners."""
    return screening.by_owner_pair(name_close_approaches(spark, tables_dir))


def conjunction_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each predicted encounter changed from run to run."""
    return trends.conjunction_trend(spark.read.parquet(table_path(tables_dir, "screening_history")))


def manoeuvres_before_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manoeuvres made after a close approach was predicted and before it took place."""
    history = spark.read.parquet(table_path(tables_dir, "screening_history"))
    return trends.manoeuvres_before_approaches(warehouse.manoeuvres(spark, tables_dir), history)


def approach_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much predictions of close approaches still change, and how many are withdrawn, by hours of warning."""
    return forecasts.approach_forecast_accuracy(spark.read.parquet(table_path(tables_dir, "screening_history")))


def elements_behind_approaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction with the age of its element sets and the newer ones that came before the encounter."""
    history = spark.read.parquet(table_path(tables_dir, "screening_history"))
    return forecasts.elements_behind_approaches(history, TableSet(spark, tables_dir).gp_snapshots)


def ground_station_passes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each object passes over the ground stations."""
    return ground.station_passes(_states(spark, tables_dir))
