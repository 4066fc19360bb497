"""Test the generic operators against naive implementations, including skewed keys and nulls."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag

from bassin.operators.changes import build_change_feed
from bassin.operators.components import find_component_roots
from bassin.operators.frames import create_small_dataframe
from bassin.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from bassin.operators.neighbours import nearest_neighbours
from bassin.operators.ordering import with_previous, with_running_total
from bassin.storage.table import Table
from tests.support import assert_frames_equal, get_final_plan, rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key and some null keys and values."""
    rng = Random(0)
    keys = ["hot"] * 20 + [None, "a", "b", "y", "z"]
    positions = rng.sample(range(3000), 3000)
    data = [
        (position, rng.choice(keys), rng.choice([None, 1, 2, 3]))
        for position in positions
    ]
    return create_small_dataframe(
        spark, data, "place int, key string, value int"
    ).repartition(8)


@pytest.mark.parametrize("within", [["key"], []])
def test_sliced_windows_match_native_windows(skewed, settings, within):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    window = Window.partitionBy(*within).orderBy("place")
    for slice_threshold in (0, 500, 3000):
        assert_frames_equal(
            with_previous(
                skewed, "result", "value", ["place"], within, slice_threshold
            ),
            skewed.withColumn("result", lag("value").over(window)),
        )
    assert_frames_equal(
        with_running_total(skewed, "result", "place", ["place"], within),
        skewed.withColumn("result", F.sum("place").over(window)),
    )


def test_lookup_join_splits_skewed_partition_against_unmaterialized_aggregate(
    skewed, settings
):
    skew_conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"}
    settings(
        {
            **NO_BROADCAST,
            **skew_conf,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    settings({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == 3000


def test_no_broadcast_above_row_limit(spark, skewed, settings):
    settings(NO_BROADCAST)
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, name int"
    )
    assert "Broadcast" in get_final_plan(
        skewed.join(broadcast_if_small(lookup_df, row_limit=3), "key")
    )
    assert "Broadcast" not in get_final_plan(
        skewed.join(broadcast_if_small(lookup_df, row_limit=2), "key")
    )
    salted_df = salted_lookup_join(skewed, lookup_df, ["key"], "place", row_limit=2)
    assert "Broadcast" not in get_final_plan(salted_df)
    assert_frames_equal(salted_df, skewed.join(lookup_df, "key"))


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(0)
    nodes = [f"{node_id:04d}" for node_id in rng.sample(range(5000), 700)]
    chain = nodes[:300]
    star = nodes[300:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
        ("alone", "alone"),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert rows(
        find_component_roots(
            create_small_dataframe(spark, edges, "node string, neighbour string")
        )
    ) == sorted(expected)


@pytest.mark.parametrize("count", [1, 3, 900])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(spark, count):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(count, 1)) * 3 + rng.normal(size=(count, 12))).round(1)
    vectors[: count // 3] = vectors[0]
    points_df = create_small_dataframe(
        spark,
        zip(map(str, range(count)), vectors.tolist()),
        "id string, vector array<double>",
    )
    actual = rows(nearest_neighbours(points_df, k=5, cell_size=8))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        len(actual)
        == len({(point, neighbour) for point, _, neighbour, _ in actual})
        == count * min(5, count - 1)
    )
    for point, rank, neighbour, distance in actual:
        assert point != neighbour
        assert distance == pytest.approx(distances[int(point), int(neighbour)])
        assert distance == pytest.approx(np.sort(distances[int(point)])[rank])


def test_change_feed_captures_changes_and_applies_idempotently(spark, tmp_path):
    old_df = create_small_dataframe(
        spark, [(None, 1), ("same", 1), ("gone", 1)], "key string, value int"
    )
    new_df = create_small_dataframe(
        spark, [(None, None), ("same", 1), ("new", 2)], "key string, value int"
    )
    changes_df = build_change_feed(
        old_df, new_df, ["key"], lambda before, after: ~before.eqNullSafe(after)
    )
    assert rows(changes_df) == [
        (None, None, "update"),
        ("gone", 1, "delete"),
        ("new", 2, "insert"),
    ]
    table = Table(spark, str(tmp_path))
    table.replace(old_df)
    for _ in range(2):
        table.amend(changes_df, ["key"])
        assert_frames_equal(table.read(), new_df)
