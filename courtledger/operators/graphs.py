"""Iterative graph algorithms on an edge list with ``src`` and ``dst`` columns.

Parallel edges are merged first. State is checkpointed to a table after every iteration, so losing
an executor costs at most one iteration and query plans do not grow.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.sql import listed, to_aliased_columns
from courtledger.operators.frames import count_row_occurrences
from courtledger.operators.joins import (
    Lookup,
    Salting,
    fits_broadcast,
    join_lookups,
    get_shuffle_partitions,
)
from courtledger.operators.packed_graph import PackedGraph
from courtledger.scratch import Workspace, materialize
from courtledger.session import defaults

# Lets a join on ``part`` and a vertex id reuse a table partitioned by ``part`` alone.
_COPARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Edge buckets (``part``) are hash-partitioned; several small ones balance better than a large one.
_PARTS_PER_PARTITION = 4


class PartitionedGraph:
    """A graph partitioned once for repeated joins of edges with the values of their ``endpoints``.

    Vertices get numeric ids, which join faster than strings. A large edge table is split into
    buckets (``part``) by source, with high-degree sources salted across several, and cached. A
    routing table maps each vertex to the buckets that need it, so an iteration shuffles only
    vertex values and never shuffles or sorts the edges.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        endpoints: Sequence[str],
        workspace: Workspace,
    ):
        indexed = workspace.save(
            vertices.selectExpr("*", "monotonically_increasing_id() number")
        )
        self._numbers = indexed.select("id", "number")
        self.vertices = indexed.selectExpr("number AS id", "* EXCEPT (id, number)")
        lookups = (
            Lookup(self._numbers.toDF(endpoint, f"{endpoint}_number"), [endpoint])
            for endpoint in ("src", "dst")
        )
        self._edges = workspace.save(
            join_lookups(edges, *lookups)
            .drop("src", "dst")
            .withColumnsRenamed({"src_number": "src", "dst_number": "dst"})
        )
        self._ends = endpoints
        self._routes = None
        self._held = ExitStack()

    def __enter__(self) -> PartitionedGraph:
        if not fits_broadcast(self._edges):
            spark = self._edges.sparkSession
            (salting,) = Salting.plan(self._edges, [["src"]])
            n_buckets = _PARTS_PER_PARTITION * get_shuffle_partitions(spark)
            bucket_expr = f"pmod(xxhash64({listed(salting.keys)}), {n_buckets}) AS part"
            edges = salting.deal(self._edges, "xxhash64(dst)").selectExpr(
                *self._edges.columns, bucket_expr
            )
            self._edges = self._cached(edges, "part")
            routes = self._edges.selectExpr(
                "part", f"explode(array({listed(self._ends)})) AS id"
            )
            self._routes = self._cached(routes.distinct(), "id")
            self._held.enter_context(defaults(spark, _COPARTITION_CONF))
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def _cached(self, df: DataFrame, partition_column: str) -> DataFrame:
        cached = df.repartition(
            get_shuffle_partitions(df.sparkSession), partition_column
        ).persist()
        self._held.callback(cached.unpersist)
        # Spark only uses a cache's partitioning once the cache is materialised.
        cached.count()
        return cached

    def with_values(self, vertices: DataFrame, value_expr: str) -> DataFrame:
        """Join ``value_expr`` of each endpoint vertex onto the edges as ``<endpoint>_value``."""
        values = vertices.selectExpr("id", f"{value_expr} AS value")
        bucket_key = []
        if self._routes is not None:
            values = self._routes.join(values.hint("shuffle_hash"), "id").hint(
                "shuffle_hash"
            )
            bucket_key = ["part"]
        joined = self._edges
        for endpoint in self._ends:
            endpoint_values = values.withColumnsRenamed(
                {"id": endpoint, "value": f"{endpoint}_value"}
            )
            joined = joined.join(endpoint_values, [*bucket_key, endpoint], "left")
        return joined

    def with_own_ids(self, vertices: DataFrame) -> DataFrame:
        """Map numeric vertex ids back to the original ids."""
        renamed = vertices.withColumnRenamed("id", "number")
        return self._numbers.join(renamed, "number").drop("number")


def symmetrise_edges(edges: DataFrame, *group_columns: str) -> DataFrame:
    """Return adjacent pairs in both directions, with ``n`` total edges, ``n_out`` from ``src``."""
    both_directions = "stack(2, src, dst, 1, dst, src, 0) AS (src, dst, outward)"
    return (
        edges.filter("src != dst")
        .selectExpr(*group_columns, both_directions)
        .groupBy(*group_columns, "src", "dst")
        .agg(*to_aliased_columns(n="count(*)", n_out="sum(outward)"))
    )


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``in_degree``, ``out_degree`` and PageRank ``score`` of each vertex ``id``.

    The score of dangling vertices (no outgoing edges) is redistributed evenly, so scores sum to 1.
    """
    with Workspace(edges.sparkSession, "pagerank") as workspace:
        weighted_edges = workspace.save(
            count_row_occurrences(edges.select("src", "dst"), "n")
        )
        degrees = to_aliased_columns(
            in_degree="sum(in_degree)", out_degree="sum(out_degree)"
        )
        endpoints = weighted_edges.selectExpr(
            "stack(2, dst, n, 0L, src, 0L, n) AS (id, in_degree, out_degree)"
        )
        with PartitionedGraph(
            endpoints.groupBy("id").agg(*degrees), weighted_edges, ["src"], workspace
        ) as graph:
            n_vertices = max(graph.vertices.count(), 1)
            state = graph.vertices.withColumn("score", F.lit(1 / n_vertices))
            score_expr = f"{(1 - damping) / n_vertices!r}D + {damping!r}D * (inflow + stranded / {n_vertices})"
            for _ in range(iterations):
                dangling_mass = state.selectExpr(
                    "sum(if(out_degree = 0, score, 0D))"
                ).scalar()
                contributions = graph.with_values(
                    state, "try_divide(score, out_degree)"
                )
                next_state = (
                    state.selectExpr("id", "in_degree", "out_degree", "0D AS flow")
                    .union(contributions.selectExpr("dst", "0L", "0L", "n * src_value"))
                    .groupBy("id")
                    .agg(*degrees, *to_aliased_columns(inflow="sum(flow)"))
                    .withColumn("stranded", dangling_mass)
                    .selectExpr(
                        "id", "in_degree", "out_degree", f"{score_expr} AS score"
                    )
                )
                state = workspace.supersede(state, next_state)
            return materialize(graph.with_own_ids(state), "pagerank")


def fit_bradley_terry(edges: DataFrame, iterations: int) -> DataFrame:
    """Fit Bradley-Terry strengths to comparisons in which ``src`` beat ``dst`` (Hunter, 2004).

    Each vertex gets one extra win and loss against a virtual opponent of strength 1, which keeps
    estimates finite for unbeaten and winless vertices. Returns ``id``, ``wins``, ``n_matches``
    and ``strength``.
    """

    def compute_edge_term(strength_a: np.ndarray, strength_b: np.ndarray) -> np.ndarray:
        return 1 / (strength_a + strength_b)

    def update_strength(
        strength: np.ndarray, wins: np.ndarray, edge_term_sum: np.ndarray
    ) -> np.ndarray:
        return (wins + 1) / (2 / (strength + 1) + edge_term_sum)

    with (
        Workspace(edges.sparkSession, "strengths") as workspace,
        PackedGraph(edges.filter("src != dst"), workspace) as graph,
    ):
        state = workspace.save(graph.filled(1.0))
        for _ in range(iterations):
            state = workspace.supersede(
                state, graph.following(state, compute_edge_term, update_strength)
            )
        fitted = graph.vertex_rows(state).toDF("id", "wins", "n_matches", "strength")
        return materialize(fitted, "strengths")


def _find_components_in_one_task(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` with its ``component`` in a single task. Only for small graphs."""

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            [*table["src"].chunks, *table["dst"].chunks]
        ).dictionary_encode()
        pairs = endpoints.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(endpoints.dictionary))
        while (roots[pairs[0]] != roots[pairs[1]]).any():
            np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pa.record_batch(
            {"id": endpoints.dictionary, "component": endpoints.dictionary.take(roots)}
        )

    dtype = edges.schema["src"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        run_union_find, f"id {dtype}, component {dtype}"
    )


def connected_components(
    edges: DataFrame, max_single_task_edges: int = 200_000
) -> DataFrame:
    """Return a ``component`` label for each vertex ``id`` that has an edge to another vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the
    lowest-hash vertex among itself and its neighbours. The graph shrinks by a constant fraction
    per step, so even a long chain takes a logarithmic number of steps. Once at most
    ``max_single_task_edges`` edges remain, a single task processes the rest.
    """

    def canonicalise_edges(df: DataFrame, a: str, b: str) -> DataFrame:
        endpoints = f"least({a}, {b}) AS src", f"greatest({a}, {b}) AS dst"
        return df.filter(f"{a} != {b}").selectExpr(*endpoints).distinct()

    with Workspace(edges.sparkSession, "components") as workspace:
        remaining_edges = workspace.save(canonicalise_edges(edges, "src", "dst"))
        mappings = []
        for step in count():
            n_edges = remaining_edges.count()
            if n_edges <= max_single_task_edges:
                if n_edges:
                    mappings.append(
                        workspace.save(_find_components_in_one_task(remaining_edges))
                    )
                break
            min_hash_endpoint = (
                f"if(xxhash64({step}, src) < xxhash64({step}, dst), src, dst) AS lower"
            )
            mapping = workspace.save(
                remaining_edges.selectExpr(
                    "explode(array(src, dst)) AS id", min_hash_endpoint
                )
                .groupBy("id")
                .agg(
                    *to_aliased_columns(
                        component=f"min_by(lower, xxhash64({step}, lower))"
                    )
                )
            )
            mappings.append(mapping)
            lookups = (
                Lookup(mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
                for endpoint in ("src", "dst")
            )
            remaining_edges = workspace.save(
                canonicalise_edges(
                    join_lookups(remaining_edges, *lookups), "new_src", "new_dst"
                )
            )

        labels = mappings[0] if mappings else remaining_edges.toDF("id", "component")
        for mapping in mappings[1:]:
            lookup = Lookup(mapping.toDF("component", "later"), ["component"], "left")
            labels = join_lookups(labels, lookup).selectExpr(
                "id", "coalesce(later, component) component"
            )
            # Later mappings are small, and consecutive broadcast joins need no checkpoint between them.
            if not fits_broadcast(mapping):
                labels = workspace.save(labels)
        return materialize(labels, "components")
