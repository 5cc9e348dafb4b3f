"""An array-packed graph for iterative algorithms that read both endpoints of every edge.

Edges are hashed on both endpoints into partitions (``part``), which also distributes the edges of
high-degree vertices. Vertices are hashed into the same number of blocks (``block``). Both stay
cached in place. The order of the vertices shared by a block and a partition is fixed up front, so
each iteration shuffles one raw numeric array between them, with no joins or hashing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from courtledger.functions.sql import to_aliased_columns
from courtledger.operators.frames import count_row_occurrences
from courtledger.scratch import Workspace

EDGES_PER_PART = 1_000_000

_VALUES_SCHEMA = "part int, block int, values binary"
_PEERS_SCHEMA = "peers binary, sizes binary"

# Sentinel partition id for a block's own values. It sorts before every real edge partition.
_NO_PART = -1


def _pack_array(values, dtype: type = np.float64) -> pa.Array:
    return pa.array([np.asarray(values, dtype).tobytes()], pa.binary())


def _unpack_array(table: pa.Table, column: str, dtype: type = np.float64) -> np.ndarray:
    return np.concatenate(
        [np.frombuffer(cell.as_buffer(), dtype) for cell in table[column]]
    )


def _sort_by_peer(
    members: pa.Table, peer_col: str
) -> tuple[pa.Table, dict[str, pa.Array]]:
    """Return the vertices in message order, plus the packed peer ids and per-peer vertex counts."""
    peers, sizes = np.unique(members[peer_col], return_counts=True)
    sorted_members = members.sort_by([(peer_col, "ascending"), ("id", "ascending")])
    return sorted_members, {
        "peers": _pack_array(peers, np.int32),
        "sizes": _pack_array(sizes, np.int32),
    }


def _pack_part(edges: pa.Table) -> pa.Table:
    endpoints = pa.concat_tables(
        pa.table({"block": edges[f"{end}_block"], "id": edges[end]})
        for end in ("src", "dst")
    )
    members, routing = _sort_by_peer(
        endpoints.group_by(["block", "id"], False).aggregate([]), "block"
    )
    vertex_indices = _pack_array(
        pc.index_in(endpoints["id"], members["id"].combine_chunks()), np.int32
    )
    edge_counts = _pack_array(edges["n"])
    return pa.table(
        {
            "part": edges["part"][:1],
            "places": vertex_indices,
            "n": edge_counts,
            **routing,
        }
    )


def _pack_block(members: pa.Table) -> pa.Table:
    members, routing = _sort_by_peer(members, "part")
    encoded_ids = members["id"].combine_chunks().dictionary_encode()
    return pa.table(
        {
            "block": members["block"][:1],
            "places": _pack_array(encoded_ids.indices, np.int32),
            "ids": pa.ListArray.from_arrays(
                [0, len(encoded_ids.dictionary)], encoded_ids.dictionary
            ),
            "out_degree": _pack_array(
                np.bincount(encoded_ids.indices, members["out_degree"])
            ),
            "degree": _pack_array(np.bincount(encoded_ids.indices, members["degree"])),
            **routing,
        }
    )


def _build_peer_messages(
    packed: pa.Table, sender_col: str, peer_col: str, values: np.ndarray
) -> pa.Table:
    peers, sizes = (
        _unpack_array(packed, name, np.int32) for name in ("peers", "sizes")
    )
    payloads = [chunk.tobytes() for chunk in np.split(values, np.cumsum(sizes)[:-1])]
    columns = {
        sender_col: pa.repeat(packed[sender_col][0], len(peers)),
        peer_col: peers,
        "values": payloads,
    }
    return pa.table(columns).select(["part", "block", "values"])


def _build_self_message(block: pa.Table, values: np.ndarray) -> pa.Table:
    sentinel_partition = pa.array([_NO_PART], pa.int32())
    return pa.table(
        {
            "part": sentinel_partition,
            "block": block["block"],
            "values": _pack_array(values),
        }
    )


class PackedGraph:
    """A directed graph with non-null ``src`` and ``dst``. A state holds one number per vertex."""

    def __init__(
        self,
        edges: DataFrame,
        workspace: Workspace,
        edges_per_partition: int = EDGES_PER_PART,
    ):
        weighted_edges = workspace.save(
            count_row_occurrences(edges.select("src", "dst"), "n")
        )
        n_cores = edges.sparkSession.sparkContext.defaultParallelism
        self._size = max(
            n_cores, math.ceil(weighted_edges.count() / edges_per_partition)
        )
        self._id_type = weighted_edges.selectExpr("coalesce(src, dst)").dtypes[0][1]

        def partition_expr(columns: str) -> str:
            return f"int(pmod(xxhash64({columns}), {self._size}))"

        ids = to_aliased_columns(
            **{end: f"CAST({end} AS {self._id_type})" for end in ("src", "dst")}
        )
        assigned_edges = weighted_edges.select(*ids, "n").select(
            "*", *to_aliased_columns(part=partition_expr("src, dst"))
        )
        self._parts = workspace.save(
            assigned_edges.select(
                "*",
                *to_aliased_columns(
                    src_block=partition_expr("src"), dst_block=partition_expr("dst")
                ),
            )
            .repartitionById(self._size, "part")
            .groupBy("part")
            .applyInArrow(
                _pack_part, f"part int, places binary, n binary, {_PEERS_SCHEMA}"
            )
        )
        vertex_schema = f"ids array<{self._id_type}>, out_degree binary, degree binary"
        self._vertices = workspace.save(
            assigned_edges.selectExpr(
                "part", "stack(2, src, n, dst, 0L) AS (id, n_out)", "n"
            )
            .groupBy("part", "id")
            .agg(
                *to_aliased_columns(
                    out_degree="sum(n_out)", degree="sum(n)", block=partition_expr("id")
                )
            )
            .repartitionById(self._size, "block")
            .groupBy("block")
            .applyInArrow(
                _pack_block,
                f"block int, places binary, {vertex_schema}, {_PEERS_SCHEMA}",
            )
        )
        self._blocks = self._vertices.drop("ids", "degree")
        self._held = ExitStack()

    def __enter__(self) -> PackedGraph:
        self._parts = self._cached(self._parts, "part")
        self._blocks = self._cached(self._blocks, "block")
        return self

    def __exit__(self, *exc_info) -> None:
        self._held.close()

    def _cached(self, df: DataFrame, by: str) -> DataFrame:
        cached = df.repartitionById(self._size, by).sortWithinPartitions(by).persist()
        self._held.callback(cached.unpersist)
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached.count()
        return cached

    def _deliver(
        self,
        messages: DataFrame,
        target: DataFrame,
        by: str,
        handler: Callable,
        schema: str = _VALUES_SCHEMA,
    ) -> DataFrame:
        grouped_messages = messages.repartitionById(self._size, by).groupBy(by)
        return (
            target.groupBy(by).cogroup(grouped_messages).applyInArrow(handler, schema)
        )

    def filled(self, value: float) -> DataFrame:
        """Return a state with every vertex set to ``value``."""

        def fill_block(block: pa.Table) -> pa.Table:
            return _build_self_message(
                block, np.full_like(_unpack_array(block, "out_degree"), value)
            )

        return self._blocks.groupBy("block").applyInArrow(fill_block, _VALUES_SCHEMA)

    def following(
        self, state: DataFrame, edge_fn: Callable, vertex_fn: Callable
    ) -> DataFrame:
        """Return the state after one iteration. Both functions must be vectorized.

        Each edge adds ``edge_fn(src_value, dst_value)`` to the totals of both endpoints, then
        each vertex is updated to ``vertex_fn(value, out_degree, total)``.
        """

        def send_vertex_values(block: pa.Table, block_state: pa.Table) -> pa.Table:
            values = _unpack_array(block_state, "values")[
                _unpack_array(block, "places", np.int32)
            ]
            return _build_peer_messages(block, "block", "part", values)

        def sum_edge_contributions(partition: pa.Table, messages: pa.Table) -> pa.Table:
            values = _unpack_array(messages.sort_by("block"), "values")
            src, dst = _unpack_array(partition, "places", np.int32).reshape(2, -1)
            contributions = _unpack_array(partition, "n") * edge_fn(
                values[src], values[dst]
            )
            totals = sum(
                np.bincount(indices, contributions, len(values))
                for indices in (src, dst)
            )
            return _build_peer_messages(partition, "part", "block", totals)

        def update_vertices(block: pa.Table, messages: pa.Table) -> pa.Table:
            out_degrees = _unpack_array(block, "out_degree")
            values, contributions = np.split(
                _unpack_array(messages.sort_by("part"), "values"), [len(out_degrees)]
            )
            totals = np.bincount(
                _unpack_array(block, "places", np.int32), contributions
            )
            return _build_self_message(block, vertex_fn(values, out_degrees, totals))

        vertex_messages = self._deliver(
            state, self._blocks, "block", send_vertex_values
        )
        partial_sums = self._deliver(
            vertex_messages, self._parts, "part", sum_edge_contributions
        )
        return self._deliver(
            state.union(partial_sums), self._blocks, "block", update_vertices
        )

    def vertex_rows(self, state: DataFrame) -> DataFrame:
        """Return one row per vertex with ``id``, ``out_degree``, total ``degree`` and ``value``."""

        def unpack_block(block: pa.Table, block_state: pa.Table) -> pa.Table:
            ids = block["ids"][0].values
            values = _unpack_array(block_state, "values")
            degrees = {
                name: _unpack_array(block, name).astype(np.int64)
                for name in ("out_degree", "degree")
            }
            return pa.table({"id": ids, **degrees, "value": values})

        schema = f"id {self._id_type}, out_degree bigint, degree bigint, value double"
        blocks = self._vertices.drop("places").repartitionById(self._size, "block")
        return self._deliver(state, blocks, "block", unpack_block, schema)
