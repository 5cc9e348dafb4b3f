"""Compare graph algorithms with Python references, using large-table plans on a skewed graph."""

import random
from collections import Counter

import pytest

from courtledger.operators.frames import create_small_dataframe
from courtledger.operators.graphs import (
    PartitionedGraph,
    fit_bradley_terry,
    connected_components,
    pagerank,
)
from courtledger.scratch import Workspace
from tests.shuffles import count_shuffled_rows
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = random.Random(7)
    random_edges = [(rng.randrange(2000), rng.randrange(3000)) for _ in range(4000)]
    return [
        *((0, v) for v in range(3000)),
        *((v, 0) for v in range(1500)),
        *random_edges,
        *random_edges[:50],
    ]


def test_pagerank(spark, as_if_large, edges):
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    score = dict.fromkeys(out_degree | in_degree, 1 / len(out_degree | in_degree))
    for _ in range(3):
        dangling_mass = sum(
            value for vertex, value in score.items() if not out_degree[vertex]
        )
        next_score = dict.fromkeys(score, (0.15 + 0.85 * dangling_mass) / len(score))
        for src, dst in edges:
            next_score[dst] += 0.85 * score[src] / out_degree[src]
        score = next_score
    actual = pagerank(
        create_small_dataframe(spark, edges, "src int, dst int"), iterations=3
    )
    assert_rows_equal(
        actual,
        [
            (vertex, in_degree[vertex], out_degree[vertex], score[vertex])
            for vertex in score
        ],
    )


def test_bradley_terry(spark, as_if_large, edges):
    games = [(a, b) for a, b in edges if a != b]
    wins = Counter(a for a, _ in games)
    games_played = Counter(player for game in games for player in game)
    strength = dict.fromkeys(games_played, 1.0)
    for _ in range(3):
        denominator = {player: 2 / (value + 1) for player, value in strength.items()}
        for a, b in games:
            for player in (a, b):
                denominator[player] += 1 / (strength[a] + strength[b])
        strength = {
            player: (wins[player] + 1) / denominator[player] for player in strength
        }
    actual = fit_bradley_terry(
        create_small_dataframe(spark, edges, "src int, dst int"), iterations=3
    )
    assert_rows_equal(
        actual, [(p, wins[p], games_played[p], strength[p]) for p in strength]
    )


def test_bradley_terry_iteration_does_not_shuffle_per_edge_rows(
    spark, as_if_large, monkeypatch
):
    shuffle_counts = []
    original_supersede = Workspace.supersede

    def supersede_spy(workspace, old, new):
        shuffle_counts.append(
            (count_shuffled_rows(new), count_shuffled_rows(new, "places"))
        )
        return original_supersede(workspace, old, new)

    monkeypatch.setattr(Workspace, "supersede", supersede_spy)
    games = spark.range(50_000).selectExpr("id % 5000 AS src", "id % 4999 AS dst")
    assert fit_bradley_terry(games, iterations=1).count() == 5000
    ((shuffled_rows, shuffled_layout_rows),) = shuffle_counts
    assert (
        shuffled_rows <= 4 * spark.sparkContext.defaultParallelism**2
        and shuffled_layout_rows == 0
    )


def test_iteration_does_not_shuffle_or_sort_edges(spark, as_if_large, edges):
    def collect_edge_operators(node) -> set[str]:
        children = (node.children().apply(n) for n in range(node.children().size()))
        node_names = (
            {node.nodeName()} if "weight" in node.output().toString() else set()
        )
        return node_names.union(*map(collect_edge_operators, children))

    edges_df = create_small_dataframe(spark, edges, "src int, dst int").selectExpr(
        "*", "src % 7 AS weight"
    )
    with (
        Workspace(spark, "graph") as workspace,
        PartitionedGraph(
            spark.range(3000), edges_df, ["src", "dst"], workspace
        ) as graph,
    ):
        edges_with_values = graph.with_values(graph.vertices, "id + 1")
        assert len(edges_with_values.collect()) == len(edges)
        operators = collect_edge_operators(
            edges_with_values._jdf.queryExecution().executedPlan().initialPlan()
        )
    assert "ShuffledHashJoin" in operators and not operators & {"Exchange", "Sort"}


@pytest.mark.parametrize("last_links", [0, 50, 1000])
def test_connected_components_on_long_chains(spark, last_links):
    vertices = random.Random(8).sample(range(400), 400)
    chains = [vertices[:300], vertices[300:398], vertices[398:]]
    edge_rows = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (999, 999)
    ]
    components: dict = {}
    actual = connected_components(
        create_small_dataframe(spark, edge_rows, "src int, dst int"), last_links
    )
    for vertex, label in actual.collect():
        components.setdefault(label, []).append(vertex)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, chains))
