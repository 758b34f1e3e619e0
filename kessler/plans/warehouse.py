"""Warehouse jobs: each reads the input tables of a folder and returns one table.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
defaults the warehouse runs with. Jobs that need a shared intermediate
(element sets, latest catalogue, object dimension) build it from the raw
snapshot tables in the same plan, so Catalyst prunes columns and pushes
filters down to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kessler.operators import breakups, catalogue, elements, graph, ground, low_orbit, marts, object_types
from kessler.session import stored
from kessler.sources.tables import TableSet

DEFAULT_TODAY = catalogue.DEFAULT_TODAY
DEFAULT_AS_OF_DAY = dt.date(2026, 10, 20)
DEFAULT_LOOKUP_ID = 48213


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def element_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object and epoch with first and last sighting, size and regime."""
    return elements.build_element_sets(_tables(spark, tables_dir).gp_snapshots)


def manoeuvres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raises, lowerings and plane changes between consecutive element sets."""
    gp = _tables(spark, tables_dir).gp_snapshots
    return elements.detect_manoeuvres(elements.build_element_sets(gp, elements.MANOEUVRE_INPUTS))


def catalogue_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogued object's newest catalogue row."""
    return catalogue.build_catalogue_latest(_tables(spark, tables_dir).satcat_snapshots)


def catalogue_changes(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Day-grain log of changes to the tracked catalogue attributes."""
    return catalogue.build_catalogue_changes(_tables(spark, tables_dir).satcat_snapshots, today)


def object_history(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Type 2 history of the tracked catalogue attributes."""
    return catalogue.build_object_history(catalogue_changes(spark, tables_dir, today))


def catalogue_as_of(
    spark: SparkSession, tables_dir: str, day=DEFAULT_AS_OF_DAY, today=DEFAULT_TODAY
) -> DataFrame:
    """Tracked catalogue attributes as they stood on ``day``."""
    return catalogue.catalogue_as_of(object_history(spark, tables_dir, today), day)


def object_history_lookup(
    spark: SparkSession, tables_dir: str, norad_cat_id: int = DEFAULT_LOOKUP_ID
) -> DataFrame:
    """One object's catalogue versions in order."""
    return catalogue.object_history(object_history(spark, tables_dir), norad_cat_id)


def object_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current object dimension: catalogue joined to the latest element set."""
    latest = elements.latest_from_snapshots(_tables(spark, tables_dir).gp_snapshots)
    return marts.build_object_dimension(catalogue_latest(spark, tables_dir), latest)


def probable_object_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each tracked object in orbit is a payload, debris or a rocket body, judged from its orbit."""
    return object_types.predict_types(object_dimension(spark, tables_dir), _tables(spark, tables_dir).gp_snapshots)


def catalogued_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue columns of the object dimension, without reading element sets."""
    return marts.catalogued_objects(catalogue_latest(spark, tables_dir))


def reentries(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Objects with a decay date, first report day and days in orbit."""
    return marts.build_reentries(
        catalogued_objects(spark, tables_dir), object_history(spark, tables_dir, today)
    )


def reentry_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-perigee objects still in orbit, lowest first."""
    return marts.build_reentry_watch(object_dimension(spark, tables_dir))


def reentry_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast watched objects sink and how soon they come down.

    The watch list is stored once; only its objects' snapshots are read for the rates.
    """
    watch = stored(reentry_watch(spark, tables_dir), "reentry-watch")
    gp = _tables(spark, tables_dir).gp_snapshots.join(watch.select("norad_cat_id"), "norad_cat_id", "left_semi")
    return low_orbit.reentry_outlook(watch, elements.build_element_sets(gp, ["mean_motion", "eccentricity"]))


def low_orbit_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects crossing each 50 km shell of low orbit, and in it on average."""
    return low_orbit.low_orbit_crowding(object_dimension(spark, tables_dir))


def new_debris_by_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches whose debris was listed only after tracking began."""
    return breakups.new_debris_by_launch(object_dimension(spark, tables_dir), object_history(spark, tables_dir))


def geostationary_slot_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geostationary objects that share a slot or drift into each other's within 30 days."""
    return ground.slot_conflicts(elements.latest_from_snapshots(_tables(spark, tables_dir).gp_snapshots))


def orbit_population(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Objects in orbit per completed day, type and regime."""
    return marts.build_orbit_population(_tables(spark, tables_dir).satcat_snapshots, today)


def population_by_owner(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Objects in orbit per completed day, owner and regime."""
    return marts.build_population_by_owner(_tables(spark, tables_dir).satcat_snapshots, today)


def population_change(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Day-over-day change of each population series."""
    return marts.population_change(orbit_population(spark, tables_dir, today))


def launches_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued launches per year."""
    return marts.build_launches_by_year(catalogued_objects(spark, tables_dir))


def owners_in_orbit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects in orbit per owner."""
    return marts.build_owners_in_orbit(catalogued_objects(spark, tables_dir))


def docked_complexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docked objects and hosts grouped into complexes by their docking links."""
    links = catalogue.docking_links(catalogue_latest(spark, tables_dir))
    comps = graph.connected_components(links)
    return comps.select(
        comps["node"].alias("norad_cat_id"),
        comps["component"].alias("complex_id"),
        comps["component_size"].alias("complex_size"),
    )
