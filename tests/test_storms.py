"""Test storm clustering against a reference flood-fill implementation."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import product
from random import Random

import pytest

from claimcast import Warehouse
from claimcast.analysis import queries
from claimcast.analysis.storms import storm_clusters
from claimcast.operators.components import connected_components
from tests.builders import SNAPSHOT, make_claim, make_df, table


def flood_fill(rows):
    points = [(row["date_of_loss"], row["grid_x"], row["grid_y"]) for row in rows]
    claims = Counter(point for point in points if None not in point)
    uncoded = Counter(
        point for point, row in zip(points, rows) if row["cat_code"] is None
    )
    unvisited, clusters = set(claims), []
    while unvisited:
        members = [unvisited.pop()]
        for day, x, y in members:
            offsets = product((-1, 0, 1), repeat=3)
            neighbors = {
                (day + timedelta(d), x + dx, y + dy) for d, dx, dy in offsets
            } & unvisited
            unvisited -= neighbors
            members.extend(neighbors)
        totals = (
            sum(counts[point] for point in members) for counts in (claims, uncoded)
        )
        clusters.append((*min(members), max(members)[0], len(members), *totals))
    return sorted(clusters)


def test_storm_clusters_match_flood_fill_on_sample_data(spark, sample_dir):
    claims = Warehouse(spark, sample_dir).snapshot("claims", SNAPSHOT)
    expected = flood_fill(claims.filter("peril_group = 'Weather'").collect())
    assert (
        sorted(map(tuple, queries.storm_clusters(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("tile_side", "edges_per_task"), [(1, 10**6), (4, 10**6), (4, 20), (100, 10**6)]
)
def test_storm_clusters_are_independent_of_tile_size(spark, tile_side, edges_per_task):
    rng = Random(7)
    scattered = [[rng.randint(-8, 8) for _ in range(3)] for _ in range(420)]
    diagonal = [[20 + step, 150 - step, step - 150] for step in range(300)]
    edge_cases = [[0, 2**31 - 1, -(2**31)], [1, 2**31 - 2, -(2**31)], [0, None, 0]]
    rows = [
        make_claim(
            date_of_loss=date(1970, 1, 1) + timedelta(day),
            grid_x=x,
            grid_y=y,
            cat_code=rng.choice([None, "", "K1"]),
        )
        for day, x, y in scattered + diagonal + edge_cases
    ]
    clusters = storm_clusters(table(spark, "claims", rows), tile_side, edges_per_task)
    assert sorted(map(tuple, clusters.collect())) == flood_fill(rows)


def test_connected_components_contracts_chains_and_stars_to_fit_one_task(spark):
    chain = Random(3).sample(range(1000), 400)
    star, pair = list(range(2000, 2200)), [5000, 5001]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    graph = make_df(spark, "node long, neighbor long", edges)
    labels = connected_components(graph, edges_per_task=80)
    members = {}
    for node, component in labels.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [sorted(chain), star, pair]
