"""Tests that fuzzy name matching sends no data through the driver that grows with the number of names."""

from firmfold.operators import similar_names
from tests.support import frame, get_physical_plan


def test_name_trigrams_and_signatures_are_not_broadcast(spark, monkeypatch):
    plans = []
    original_checkpoint = similar_names.checkpoint
    monkeypatch.setattr(
        similar_names,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    names_df = frame(
        spark, "name string", [("acme holdings",), ("acme holdings.",), ("bolt",)]
    )
    pairs_df = similar_names.find_similar_pairs(names_df)
    assert pairs_df.collect() == [("acme holdings", "acme holdings.", 11 / 12)]
    assert "BroadcastExchange" not in get_physical_plan(pairs_df)
    assert not [plan for plan in plans if "BuildLeft" in plan]
