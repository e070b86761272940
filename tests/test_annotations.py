"""Loading device parameters and tags: each rule, several at once, and what is stored."""

from __future__ import annotations

from telemetra import schemas
from telemetra.plans.annotations import load_annotations
from telemetra.sinks.store import CommittedTable
from tests.builders import channels, things


def test_rows_load_or_are_set_aside_with_their_rules(spark, scratch):
    params = [
        (1, 1, "gain", "2"), (2, 1, "Gain", "2"), (3, 2, "gain", "2"), (4, 2, "gain", "3"), (5, 9, "gain", "2"),
        (6, None, "gain", "2"), (7, None, "gain", "2"), (8, 3, "k" * 20, "v" * 10), (9, 3, "k" * 21, None), (10, 9, "x", "v" * 11), (11, 9, "x", "1"),
    ]
    tags = [(1, 1, "hall"), (2, 1, "hall"), (3, 1, None), (4, 1, None), (5, 2, "é" * 30), (6, 2, "é" * 31)]
    files = {
        "thing_params": spark.createDataFrame(params, "id long, id_thing long, key string, value string"),
        "thing_tags": spark.createDataFrame([], "id long, id_thing long, name string"),
        "channel_tags": spark.createDataFrame(tags, "id long, id_thingsensor long, name string"),
    }
    found = load_annotations(files, {"things": things(spark), "channels": channels(spark)}, scratch).collect()
    assert all(r["loaded"] == (r["rules"] is None) for r in found)
    assert {(r["table_name"], r["id"]): r["rules"] for r in found} == {
        **{("thing_params", i): None for i in (1, 2, 8)},
        **{("thing_params", i): "unique" for i in (3, 4)},
        ("thing_params", 5): "reference",
        **{("thing_params", i): "not_null" for i in (6, 7)},
        ("thing_params", 9): "not_null,too_long",
        ("thing_params", 10): "reference,too_long,unique",
        ("thing_params", 11): "reference,unique",
        **{("channel_tags", i): "unique" for i in (1, 2)},
        **{("channel_tags", i): "not_null" for i in (3, 4)},
        ("channel_tags", 5): None,
        ("channel_tags", 6): "too_long",
    }
    stored = CommittedTable(spark, scratch, "thing_params", schemas.THING_PARAMS).read().collect()
    assert {(r["id"], r["id_thing"], r["key"], r["value"]) for r in stored} == {p for p in params if p[0] in (1, 2, 8)}
    assert all(r["dt"] is not None for r in stored)
