"""Compare nearest-neighbour search and site clustering with brute force on dense clusters, poles, the antimeridian and outliers."""

import numpy as np
import pytest

from stillwell.operators.components import connected_components
from stillwell.operators.spatial import nearest, with_site
from tests.build import make_df, values

LOCATION_SCHEMA = "seq BIGINT, group INT, lon DOUBLE, lat DOUBLE"


def make_random_positions(seed):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal((7, 51), 0.3, (60, 2)),
        rng.normal((7.2 + seed / 1000, 51), 0.00002, (80, 2)),
        rng.normal((8, 50), 0.004, (40, 2)),
        np.tile((7.5, 50.5), (20, 1)),
        np.column_stack([rng.uniform(-180, 180, 8), rng.uniform(89.997, 90, 8)]),
        [(179.9995, 10), (-179.9995, 10), (0, 0), (-70, -60)],
    ]
    return np.vstack(clusters)


def make_locations_df(spark, positions):
    return make_df(
        spark,
        LOCATION_SCHEMA,
        [{"group": 0, "lon": lon, "lat": lat} for lon, lat in positions],
    )


def great_circle_distances(sources, targets):
    def to_unit_vectors(positions):
        lon, lat = np.radians(positions).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(sources)[:, None] - to_unit_vectors(targets)[None], axis=2
    )
    return 2 * 6_371_000 * np.arcsin(chords / 2)


@pytest.mark.parametrize(
    ("k", "within_m", "cell_limit"), [(3, None, 256), (3, None, 6), (1, 250, 6)]
)
def test_nearest_matches_brute_force(spark, k, within_m, cell_limit):
    sources = make_random_positions(1)
    targets = make_random_positions(2)
    expected = [
        (source, rank, target, row[target])
        for source, row in enumerate(great_circle_distances(sources, targets))
        for rank, target in enumerate(np.argsort(row, kind="stable")[:k], start=1)
        if within_m is None or row[target] <= within_m
    ]
    targets_df = make_locations_df(spark, targets).withColumnRenamed("seq", "target")
    neighbours = nearest(
        make_locations_df(spark, sources), targets_df, k, within_m, cell_limit
    )
    actual = values(neighbours, "seq", "rank", "target", "distance_m")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3] for row in actual], [row[3] for row in expected], rtol=0, atol=1e-3
    )


def test_nearest_returns_fewer_than_k_rows_with_too_few_targets(spark):
    targets = make_locations_df(spark, [(0, 0), (170, -5)]).withColumnRenamed(
        "seq", "target"
    )
    sources = make_df(
        spark,
        LOCATION_SCHEMA,
        [{"group": 0, "lon": -10, "lat": 5}, {"group": 1, "lon": 0, "lat": 0}],
    )
    assert values(nearest(sources, targets, 3), "seq", "rank", "target") == [
        (0, 1, 0),
        (0, 2, 1),
    ]


@pytest.mark.parametrize("cell_limit", [256, 1])
def test_sites_match_brute_force(spark, cell_limit):
    chain = [(9 + 0.0033 * i, 48) for i in range(40)]
    disconnected_chain = [(9 + 0.0034 * i, 47) for i in range(5)]
    positions = np.vstack([make_random_positions(1), chain, disconnected_chain])
    connected = great_circle_distances(positions, positions) <= 250
    for _ in range(9):
        connected = connected @ connected
    members = (
        with_site(make_locations_df(spark, positions), 250, cell_limit)
        .groupBy("site")
        .agg({"seq": "collect_set"})
        .collect()
    )
    assert {frozenset(row[1]) for row in members} == {
        frozenset(np.flatnonzero(row)) for row in connected
    }


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = spark.range(500).selectExpr("id", "id + 1")
    star = spark.range(1001, 1400).selectExpr("1000L", "id")
    sizes = connected_components(chain.union(star)).groupBy("component").count()
    assert values(sizes, "count") == [400, 501]
