"""Skew-resistant joins, for data where one key accounts for a large fraction of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from courtledger.functions.sql import (
    all_not_null,
    listed,
    to_aliased_columns,
    quoted,
    record,
    inline_structs,
)
from courtledger.operators.frames import create_small_dataframe, union_all
from courtledger.parallel import run_in_parallel
from courtledger.scratch import materialize

# Hot keys are detected by sampling. The sample affects only task assignment, never the result.
_SKEW_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_HITS = 16

# Salt buckets are hash-partitioned, so several small buckets balance better than one large one.
_SALTS_PER_HALF = 4

# Each partition's lookup rows are joined in memory, so the partition count scales with table size.
_ROWS_PER_PART = 200_000

# Maximum number of 64-bit words in a key bitmap. False positives only send more rows to the join.
_BITMAP_SIZE = 1 << 19


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _is_broadcast_candidate(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on compressed file sizes, allows a broadcast."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= _get_broadcast_threshold(df.sparkSession)


def _width(value_expr: str, dtype: DataType) -> str:
    """Build a SQL expression for the in-memory size of a value, in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8L + coalesce(octet_length({value_expr}), 0)"
    if isinstance(dtype, StructType):
        field_sizes = (
            _width(f"{value_expr}.{quoted(child.name)}", child.dataType)
            for child in dtype
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(dtype, ArrayType):
        element_size = _width("element", dtype.elementType)
        return f"coalesce(aggregate({value_expr}, 24L, (total, element) -> total + {element_size}), 8L)"
    if isinstance(dtype, MapType):
        keys_size = _width(f"map_keys({value_expr})", ArrayType(dtype.keyType))
        return f"{keys_size} + {_width(f'map_values({value_expr})', ArrayType(dtype.valueType))}"
    return "8L"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows of ``df`` in memory are within ``spark.sql.autoBroadcastJoinThreshold``.

    Repetitive rows compress a hundredfold, so a table that looks small on storage is measured.
    """
    if not _is_broadcast_candidate(df):
        return False
    row_size_expr = " + ".join(
        ["8L", *(_width(quoted(column.name), column.dataType) for column in df.schema)]
    )
    ((total_bytes,),) = df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()
    return total_bytes <= _get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _key_hash_expr(key_columns: Sequence[str]) -> str:
    # Cast to string so both sides hash identically even if one has a wider integer type.
    return f"xxhash64({', '.join(f'string({quoted(name)})' for name in key_columns)})"


@dataclass(frozen=True)
class Salting:
    """Salting plan for one join. ``hot`` maps each hot key's hash to its number of salts.

    Salt the large side with ``deal``, replicate the other with ``copy``, and join on ``keys``.
    """

    on: Sequence[str]
    hot: dict[int, int] = field(default_factory=dict)

    @classmethod
    def plan(
        cls,
        facts: DataFrame,
        keys: Sequence[Sequence[str]],
        n_partitions: int | None = None,
    ) -> list[Salting]:
        """Detect hot keys for several joins at once, reading only the key columns of ``facts``.

        A key is hot if it alone would fill more than half a shuffle partition, so there are fewer
        than two hot keys per partition, however large ``facts`` is.
        """
        saltings = [cls(on) for on in keys]
        if not saltings:
            return []
        # Append a constant hash to every row so that the highest count equals the sample size.
        hash_exprs = ", ".join([*(salting._key_hash for salting in saltings), "0L"])
        n_half_partitions = 2 * (
            n_partitions or get_shuffle_partitions(facts.sparkSession)
        )
        top_keys = (
            facts.sample(_SKEW_SAMPLE_FRACTION, seed=0)
            .selectExpr(f"posexplode(array({hash_exprs})) AS (position, hash)")
            .groupBy("position", "hash")
            .agg(*to_aliased_columns(hits="count(*)"))
            .filter(f"hits > {_MIN_SAMPLE_HITS}")
            .orderBy(F.desc("hits"))
            .take(n_half_partitions * len(saltings) + 1)
        )
        for position, key_hash, hits in top_keys:
            half_partitions_filled = n_half_partitions * hits / top_keys[0].hits
            if position < len(saltings) and half_partitions_filled > 1:
                saltings[position].hot[key_hash] = math.ceil(
                    _SALTS_PER_HALF * half_partitions_filled
                )
        return saltings

    @property
    def column(self) -> str:
        return "_salt_" + "_".join(self.on)

    @property
    def keys(self) -> list[str]:
        return [*self.on, self.column] if self.hot else list(self.on)

    @property
    def _key_hash(self) -> str:
        return _key_hash_expr(self.on)

    def deal(self, facts: DataFrame, spread_expr: str) -> DataFrame:
        """Assign each row of a hot key a salt derived from the integer ``spread_expr``."""
        return self._salted(
            facts, f"CAST(pmod({spread_expr}, coalesce(_n_salts, 1)) AS INT)"
        )

    def copy(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt."""
        return self._salted(table, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if not self.hot:
            return df
        salt_counts = create_small_dataframe(
            df.sparkSession, self.hot.items(), "_hot_hash bigint, _n_salts int"
        )
        return (
            df.join(
                F.broadcast(salt_counts),
                F.expr(f"{self._key_hash} = _hot_hash"),
                "left",
            )
            .selectExpr("*", f"{salt_expr} AS {quoted(self.column)}")
            .drop("_hot_hash", "_n_salts")
        )


def _spread(columns: Sequence[str]) -> str:
    """Build a hash expression that distinguishes identical rows in different partitions.

    It is independent of row order, so a retried task routes every row as the failed attempt did.
    """
    return f"xxhash64(spark_partition_id(), {listed(columns)})"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table with one or a few rows per key, joined on columns of the same name.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "inner"


def join_lookups(
    facts: DataFrame, *lookups: Lookup, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Join each lookup table to ``facts``, which must contain all their join keys.

    Tables within the broadcast threshold are broadcast. Larger ones use a shuffle join, with each
    hot key salted in proportion to its frequency and its lookup row replicated for each salt.
    ``spread_by`` names columns that distinguish a hot key's rows, such as an id. Without it, even
    exact duplicates are distributed, but Spark cannot prune columns or push down filters.
    """
    small_lookups, large_lookups = _split_lookups_by_size(facts.sparkSession, lookups)
    # Run broadcast joins last so that the columns they add are never shuffled.
    return _broadcast_join(
        _shuffle_join(facts, large_lookups, spread_by), small_lookups
    )


def _split_lookups_by_size(
    spark: SparkSession, lookups: Sequence[Lookup]
) -> tuple[list[Lookup], list[Lookup]]:
    """Split lookups into those small enough to broadcast and those that need a shuffle."""
    can_broadcast = run_in_parallel(
        spark, fits_broadcast, (lookup.table for lookup in lookups)
    )
    small_lookups = [
        lookup for lookup, fits in zip(lookups, can_broadcast, strict=True) if fits
    ]
    return small_lookups, [lookup for lookup in lookups if lookup not in small_lookups]


def _broadcast_join(facts: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    for lookup in lookups:
        facts = facts.join(F.broadcast(lookup.table), list(lookup.on), lookup.how)
    return facts


def _shuffle_join(
    facts: DataFrame, lookups: Sequence[Lookup], spread_by: Sequence[str]
) -> DataFrame:
    saltings = Salting.plan(facts, [lookup.on for lookup in lookups])
    joined = facts
    if any(salting.hot for salting in saltings):
        spread_expr = (
            f"xxhash64({listed(spread_by)})" if spread_by else _spread(facts.columns)
        )
        joined = facts.selectExpr("*", f"{spread_expr} AS _spread")
    for lookup, salting in zip(lookups, saltings, strict=True):
        replicated = salting.copy(lookup.table)
        if _is_broadcast_candidate(lookup.table):
            replicated = replicated.hint("merge")
        joined = salting.deal(joined, "_spread").join(
            replicated, salting.keys, lookup.how
        )
        joined = joined.drop(salting.column)
    return joined.drop("_spread")


def join_lookups_copartitioned(
    facts: DataFrame, *lookups: Lookup, by: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Like ``join_lookups``, but shuffle a wide fact table only once for all large lookups.

    Facts are partitioned on ``by``, with hot keys salted on ``spread_by``, and each partition
    receives the lookup rows it needs. A lookup whose join key includes ``by`` is partitioned
    directly, except for its hot-key rows. Routing those rows and the other lookups requires
    rescanning the key columns of ``facts``.
    """
    spark = facts.sparkSession
    small_lookups, large_lookups = _split_lookups_by_size(spark, lookups)
    if len(large_lookups) < 2:
        return _broadcast_join(
            _shuffle_join(facts, large_lookups, spread_by), small_lookups
        )
    aligned_lookups = [lookup for lookup in large_lookups if set(by) <= set(lookup.on)]
    tables = [facts, *(lookup.table for lookup in aligned_lookups)]
    n_rows = max(run_in_parallel(spark, lambda table: table.count(), tables))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / _ROWS_PER_PART)
    )
    fact_plan, *lookup_plans = run_in_parallel(
        spark, lambda table: Salting.plan(table, [by], n_partitions)[0], tables
    )
    hot_hashes = ", ".join(
        sorted(
            {
                f"{key_hash}L"
                for plan in (fact_plan, *lookup_plans)
                for key_hash in plan.hot
            }
        )
    )
    is_hot = f"{_key_hash_expr(by)} IN ({hot_hashes})" if hot_hashes else "false"

    def add_partition_id(df: DataFrame, salt_expr: str = "0") -> DataFrame:
        partition_expr = (
            f"int(pmod(xxhash64({_key_hash_expr(by)}, {salt_expr}), {n_partitions}))"
        )
        return df.selectExpr("*", f"{partition_expr} AS _part")

    salted_facts = fact_plan.deal(facts, f"xxhash64({listed(spread_by)})")
    assigned_facts = (
        add_partition_id(salted_facts, quoted(fact_plan.column))
        if fact_plan.hot
        else add_partition_id(facts)
    )
    joined = assigned_facts.drop(fact_plan.column).repartitionById(
        n_partitions, "_part"
    )
    for lookup in large_lookups:
        if lookup in aligned_lookups:
            rows = add_partition_id(lookup.table.filter(f"NOT {is_hot}"))
            if hot_hashes:
                rows = union_all(
                    [
                        rows,
                        _replicate_lookup_by_partition(
                            assigned_facts, lookup, large_lookups, is_hot
                        ),
                    ]
                )
        else:
            rows = _replicate_lookup_by_partition(assigned_facts, lookup, large_lookups)
        partitioned_lookup = rows.repartitionById(n_partitions, "_part").hint(
            "shuffle_hash"
        )
        joined = joined.join(partitioned_lookup, ["_part", *lookup.on], lookup.how)
    return _broadcast_join(joined.drop("_part"), small_lookups)


def _replicate_lookup_by_partition(
    facts: DataFrame,
    lookup: Lookup,
    lookups: Sequence[Lookup],
    key_filter: str = "true",
) -> DataFrame:
    """Replicate each lookup row once per fact partition (``_part``) that contains its key.

    ``key_filter`` is a predicate on the key columns that selects which keys to replicate.
    Lookups that alias the same table request the same rows, so Spark shuffles them only once.
    """

    def get_key_positions(candidate: Lookup) -> list[int]:
        return [candidate.table.columns.index(name) for name in candidate.on]

    keys = (
        record(**{f"key_{i}": quoted(name) for i, name in enumerate(other.on)})
        for other in lookups
        if other is lookup
        or (
            get_key_positions(other) == get_key_positions(lookup)
            and other.table.sameSemantics(lookup.table)
        )
    )
    requested_keys = (
        facts.filter(key_filter)
        .selectExpr("_part", inline_structs(keys))
        .toDF("_part", *lookup.on)
    )
    # Encode up to 64 target partitions per row as a bitmask instead of using one row for each.
    partition_masks = requested_keys.groupBy(
        *lookup.on, *to_aliased_columns(_first_part="_part - _part % 64")
    ).agg(*to_aliased_columns(_parts="bit_or(shiftleft(1L, _part % 64))"))
    return (
        partition_masks.join(
            lookup.table.filter(key_filter).hint("merge"), list(lookup.on)
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS _bit")
        .filter("getbit(_parts, _bit) = 1")
        .selectExpr(*map(quoted, lookup.table.columns), "_first_part + _bit AS _part")
    )


def join_sparse_lookups(
    facts: DataFrame, *lookups: Lookup, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``join_lookups``, for left joins with few matches. Most unmatched facts skip shuffling.

    A broadcast bitmap of each large table's keys selects candidate facts, and the join confirms
    them. Keys must be strings or integers. ``facts`` is read several times, so materialize it
    first if it is expensive to compute.
    """
    if any(lookup.how != "left" for lookup in lookups):
        raise ValueError("Only left lookups keep the facts that match nothing.")
    small_lookups, large_lookups = _split_lookups_by_size(facts.sparkSession, lookups)
    if not large_lookups:
        return _broadcast_join(facts, small_lookups)
    flagged = facts.selectExpr("*", "false AS _possible")
    for lookup in large_lookups:
        word_index = f"pmod({_key_hash_expr(lookup.on)} >> 6, {_BITMAP_SIZE})"
        mask = f"shiftleft(1L, int({_key_hash_expr(lookup.on)} & 63))"
        bitmap = lookup.table.groupBy(*to_aliased_columns(_cell=word_index)).agg(
            *to_aliased_columns(_bits=f"bit_or({mask})")
        )
        flagged = flagged.join(
            F.broadcast(bitmap), F.expr(f"{word_index} = _cell"), "left"
        ).selectExpr(
            *map(quoted, facts.columns),
            f"_possible OR (coalesce(_bits, 0L) & {mask}) != 0 AS _possible",
        )
    candidates = flagged.filter("_possible")
    unmatched = flagged.filter("NOT _possible")
    joined = union_all([_shuffle_join(candidates, large_lookups, spread_by), unmatched])
    return _broadcast_join(joined.drop("_possible"), small_lookups)


def join_many_to_many(
    left: DataFrame, right: DataFrame, rows_per_bucket: int = 64
) -> DataFrame:
    """Inner join on all common columns, salting keys that have many rows on both sides.

    These keys produce far more output than input rows, which sampling the input cannot detect.
    Their ``right`` rows are split into buckets of about ``rows_per_bucket``, each joined in its
    own task.
    """
    on = [name for name in left.columns if name in right.columns]
    bucket_counts = right.groupBy(*on).agg(
        *to_aliased_columns(_n_shares=f"int(ceil(count(*) / {rows_per_bucket:d}))")
    )
    hot_keys = Lookup(
        materialize(bucket_counts.filter("_n_shares > 1"), "crowded-keys"), on, "left"
    )
    if hot_keys.table.isEmpty():
        return left.join(right, on)
    n_buckets = "coalesce(_n_shares, 1)"
    n_partitions = get_shuffle_partitions(left.sparkSession)

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted = join_lookups(df, hot_keys).selectExpr(
            "* EXCEPT (_n_shares)", f"{salt_expr} AS _share"
        )
        return salted.repartition(n_partitions, *on, "_share")

    replicated_left = salt_and_repartition(
        left, f"explode(sequence(0, {n_buckets} - 1))"
    )
    salted_right = salt_and_repartition(
        right, f"int(pmod(xxhash64({listed(right.columns)}), {n_buckets}))"
    )
    return replicated_left.join(salted_right.hint("merge"), [*on, "_share"]).drop(
        "_share"
    )


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    fact_time: str,
    history_time: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the latest ``history`` row for its key at or before the fact's time.

    ``history`` must have at most one row per key and time. Its columns are null for facts with a
    null time or no preceding row. Both tables are merged in one sorted pass, so no fact is
    compared with more than one history row. Hot keys are salted across several tasks.

    Hot keys are detected in ``probe``, which defaults to ``facts``. If ``facts`` is expensive to
    compute, pass its stored source table as ``probe`` so that it is evaluated only once.
    """
    (salting,) = Salting.plan(facts if probe is None else probe, [on])
    value_columns = [name for name in history.columns if name not in on]
    history_rows = history.filter(all_not_null([*on, history_time])).selectExpr(
        *map(quoted, on),
        f"{quoted(history_time)} AS _time",
        f"struct({listed(value_columns)}) AS _entry",
    )
    fact_rows = facts.selectExpr("*", f"{quoted(fact_time)} AS _time")
    latest_expr = f"""last(_entry, true) OVER (
        PARTITION BY {listed(salting.keys)} ORDER BY _time NULLS FIRST, _entry IS NULL
        ROWS UNBOUNDED PRECEDING)"""
    return (
        union_all(
            [
                salting.deal(fact_rows, _spread(facts.columns)),
                salting.copy(history_rows),
            ]
        )
        .selectExpr("*", f"{latest_expr} AS _latest")
        .filter("_entry IS NULL")
        .selectExpr(*map(quoted, facts.columns), "_latest.*")
    )
