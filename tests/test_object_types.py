"""Predicted object types: accuracy on objects that the judging model has not seen."""

import os

import pytest

from kessler.operators.object_types import TYPES, predict_types
from kessler.plans import warehouse
from kessler.sources.tables import TableSet
from tests.conftest import data_root


def test_known_types_are_found_again(spark):
    tables = os.path.join(data_root(), "sf0.1")
    rows = warehouse.probable_object_types(spark, tables).collect()
    expected = warehouse.object_dimension(spark, tables).where("is_in_orbit and latest_epoch is not null")
    assert sorted(r.norad_cat_id for r in rows) == sorted(r[0] for r in expected.select("norad_cat_id").collect())
    assert all(r.predicted_type in TYPES and 0 < r.probability <= 1 for r in rows)
    known = [r for r in rows if r.object_type in TYPES]
    commonest = max(sum(r.object_type == t for r in known) for t in TYPES)
    assert len(known) >= 500
    assert sum(r.predicted_type == r.object_type for r in known) >= commonest + 0.2 * len(known)


def test_nothing_to_learn_from(spark, sf_small):
    unknown = warehouse.object_dimension(spark, sf_small).where("object_type = 'UNK'")
    with pytest.raises(ValueError, match="known type"):
        predict_types(unknown, TableSet(spark, sf_small).gp_snapshots)
