"""Equi-joins that stay balanced under key skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from crossweave.functions.parcels import PACKED_BATCH_SCHEMA, pack, with_unpacked_rows
from crossweave.functions.sql import column_list_sql, quoted
from crossweave.scratch import MaterializedTable, materialize, measure, task_count
from crossweave.settings import broadcast_bytes, shuffle_tasks, task_rows

# Target number of rows per side in one cell of a hot key's salting grid.
CELL_ROWS = 512
# Hot keys are detected on a sample that contains about this many rows per full cell.
HOT_KEY_SAMPLE_ROWS = 32
# Bloom filters are split into pages of 16 words and use up to `BLOOM_BITS_PER_KEY` bits per key, subject to a size cap.
BLOOM_BITS_PER_KEY = 32
MAX_BLOOM_PAGES = 1 << 18
# Larger key sets are split across several Bloom filters. Overfilling one adds false positives, never false negatives.
SIEVE_KEYS = 16_000_000
MAX_BLOOM_FILTERS = 8
# A join side is worth Bloom filtering if its row count exceeds the other side's by this factor.
SIZE_IMBALANCE_RATIO = 3
# Approximate in-memory size of a row with a name and a few short values.
RECORD_BYTES = 128


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of `rows` to `lookup_df`, which has one row, or a small bounded number, per key.

    The null-safe condition also forces a dedicated shuffle on both sides. Adaptive query execution needs
    that to split a hot key: it does not optimize a join that reuses an aggregate's partitioning.
    """
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(on)}
    join_condition = expr(
        " AND ".join(
            f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
        )
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def broadcast_if_small(table: MaterializedTable) -> DataFrame:
    """Return the rows of `table`, with a broadcast hint if their measured size is within the limit."""
    return (
        broadcast(table.rows)
        if table.bytes <= broadcast_bytes(table.rows.sparkSession)
        else table.rows
    )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Run a salted inner or left equi-join for keys that may repeat on both sides. Reads both inputs twice.

    A many-to-many join can have small inputs and a huge output, which adaptive query execution cannot
    detect. Each hot key is therefore salted over a grid: a left row is replicated across one grid row,
    a right row across one grid column, and the cell becomes part of the join key. The choice of hot keys
    affects only load balance, so they are detected on a sample.
    """
    num_partitions = shuffle_tasks(left.sparkSession)
    key_sql = _common_type_keys_sql(left, right, on)
    hash_exprs = [f"xxhash64({key_sql}) AS _hash", f"hash({key_sql}) AS _check"]
    has_key = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in on)
    sample_fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / cell_rows)
    salt_grids = measure(
        left.where(has_key)
        .selectExpr(*hash_exprs, "true AS is_left")
        .union(right.where(has_key).selectExpr(*hash_exprs, "false"))
        .sample(sample_fraction, seed=0)
        .groupBy("_hash", "_check")
        .agg(*_side_count_columns(sample_fraction))
        .where(f"(n_left + 1D) * (n_right + 1D) > {cell_rows**2}")
        .selectExpr(
            "_hash",
            "_check",
            f"int(least(n_left DIV {cell_rows} + 1, {4 * num_partitions})) AS _rows",
            f"int(least(n_right DIV {cell_rows} + 1, {4 * num_partitions})) AS _columns",
        )
    )
    if not salt_grids.count:
        return left.join(right, list(on), how)

    def add_salt(
        rows: DataFrame, salt_col: str, replica_col: str, flag_expr: str
    ) -> DataFrame:
        return (
            rows.selectExpr("*", *hash_exprs)
            .join(broadcast_if_small(salt_grids), ["_hash", "_check"], "left")
            .selectExpr(
                *map(quoted, rows.columns),
                f"int(pmod(xxhash64({column_list_sql(rows.columns)}), coalesce({salt_col}s, 1))) AS {salt_col}",
                f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
                flag_expr,
            )
            .repartition(num_partitions, *map(quoted, on), "_row", "_column")
        )

    joined_df = add_salt(
        left, "_row", "_column", "coalesce(_columns, 1) > 1 AS _copied"
    ).join(
        add_salt(right, "_column", "_row", "true AS _met"),
        [*on, "_row", "_column"],
        how,
    )
    # A replicated left row always matches in at least one cell, so its unmatched replicas can be dropped.
    return joined_df.where("_met OR NOT _copied").drop(
        "_row", "_column", "_copied", "_met"
    )


def _common_type_keys_sql(left: DataFrame, right: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that casts the join keys to common types, so equal values hash identically on both sides."""
    common_types = (
        left.select(*map(quoted, on)).union(right.select(*map(quoted, on))).dtypes
    )
    return ", ".join(f"CAST({quoted(name)} AS {dtype})" for name, dtype in common_types)


def _side_count_columns(sample_fraction: float) -> list[Column]:
    side_conditions = {"n_left": "is_left", "n_right": "NOT is_left"}
    return [
        expr(f"bigint(count_if({condition}) / {sample_fraction}D) AS {name}")
        for name, condition in side_conditions.items()
    ]


def group_by_cell(
    left: DataFrame, right: DataFrame, salt_by: str, size: int
) -> GroupedData:
    """Group about `size` input rows so that each left/right pair with the same `_key` shares exactly one group.

    Both sides must have the same columns, and `is_left` is added. Each group holds many keys. A group that is too
    large for one task is salted over a grid as in `spread_join`, using the values of the `salt_by` column.
    """
    assigned_df, num_partitions = _assign_cells(left, right, salt_by, size)
    return assigned_df.repartition(num_partitions, "_cell").groupBy("_cell")


def apply_in_cells(
    left: DataFrame,
    right: DataFrame,
    salt_by: str,
    size: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each `group_by_cell` group, shuffling the rows as packed batches.

    The columns must be integers, booleans or strings, without nulls.
    """
    assigned_df, num_partitions = _assign_cells(left, right, salt_by, size)
    packed_df = assigned_df.mapInArrow(pack, PACKED_BATCH_SCHEMA).repartition(
        num_partitions, "_cell"
    )
    return packed_df.groupBy("_cell").applyInArrow(
        with_unpacked_rows(func, to_arrow_schema(assigned_df.drop("_cell").schema)),
        schema,
    )


def _assign_cells(
    left: DataFrame, right: DataFrame, salt_by: str, size: int
) -> tuple[DataFrame, int]:
    """Return the union of both sides with `is_left`, one row per assigned `_cell`, and the partition count to use."""
    spark = left.sparkSession
    max_side_rows = task_rows(spark) // 4 + 1
    num_partitions = task_count(
        spark, size, least=20_000, most=max(2 * max_side_rows, 20_000)
    )
    union_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    rows = union_df.selectExpr(
        "*", f"int(pmod(xxhash64(_key), {4 * num_partitions})) AS _cell"
    )
    cell_sql = "_cell"
    if size > 2 * max_side_rows:
        sample_modulus = max(1, min(64, max_side_rows // HOT_KEY_SAMPLE_ROWS))
        salt_grids = measure(
            rows.where(f"pmod(xxhash64({quoted(salt_by)}), {sample_modulus}) = 0")
            .groupBy("_cell")
            .agg(*_side_count_columns(1 / sample_modulus))
            .selectExpr(
                "_cell",
                f"n_left DIV {max_side_rows} + 1 AS _rows",
                f"n_right DIV {max_side_rows} + 1 AS _columns",
            )
            .where("_rows * _columns > 1")
        )
        if salt_grids.count:
            rows = rows.join(broadcast_if_small(salt_grids), "_cell", "left").fillna(
                1, ["_rows", "_columns"]
            )
            rows = rows.selectExpr(
                "*", "explode(sequence(0, IF(is_left, _columns, _rows) - 1)) AS _across"
            )
            grid_row = f"IF(is_left, pmod(hash({quoted(salt_by)}), _rows), _across)"
            grid_column = (
                f"IF(is_left, _across, pmod(hash({quoted(salt_by)}), _columns))"
            )
            cell_sql = f"_cell + {4 * num_partitions} * ({grid_row} * _columns + {grid_column})"
    return (
        rows.selectExpr(*map(quoted, union_df.columns), f"{cell_sql} AS _cell"),
        num_partitions,
    )


def bloom_filter_by_key(rows: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Keep the `rows` whose `_key` is in `keys_df` (about `count` keys), plus a few false positives, without shuffling them."""
    return _with_bloom_flag(rows, keys_df, count).where("_passes").drop("_passes")


def exceeds_broadcast_limit(spark: SparkSession, count: int) -> bool:
    """Return whether `count` rows are too large to broadcast, which makes `prefilter_for_join` worth its overhead."""
    return count * RECORD_BYTES > broadcast_bytes(spark)


def prefilter_for_join(
    rows: DataFrame, table: MaterializedTable, on: Sequence[str]
) -> DataFrame:
    """Drop nearly all `rows` with no match in `table` to avoid shuffling them. Key comparison is null-safe."""
    key_sql = f"xxhash64({_common_type_keys_sql(rows, table.rows, on)}) AS _key"
    return bloom_filter_by_key(
        rows.selectExpr("*", key_sql), table.rows.selectExpr(key_sql), table.count
    ).drop("_key")


def _with_bloom_flag(rows: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Add `_passes`, which is true if the row's `_key` passes a Bloom filter built from `keys_df`."""
    num_pages = min(1 + count * BLOOM_BITS_PER_KEY // (16 * 64), MAX_BLOOM_PAGES)
    hash_sql = "xxhash64(bigint(_key))"
    page_index = f"pmod({hash_sql}, {num_pages})"
    word_index = f"int(shiftrightunsigned({hash_sql}, 60))"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (36, 42, 48, 54)
    )
    words_sql = ", ".join(
        f"bit_or(IF(_word = {index}, _bits, 0L))" for index in range(16)
    )
    bloom_df = (
        keys_df.selectExpr("_key", f"{page_index} AS _page")
        .repartition("_page")
        .selectExpr("_page", f"{word_index} AS _word", f"{bit_mask} AS _bits")
        .groupBy("_page")
        .agg(expr(f"array({words_sql}) AS _sieve"))
    )
    joined_df = rows.selectExpr("*", f"{page_index} AS _page").join(
        broadcast(bloom_df), "_page", "left"
    )
    return joined_df.selectExpr(
        "* EXCEPT (_page, _sieve)",
        f"(~get(_sieve, {word_index}) & ({bit_mask})) <=> 0 AS _passes",
    )


def sparse_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a left, inner or semi `lookup_join` where most `rows` have no match, avoiding a shuffle of those rows.

    `lookup_df` is materialized eagerly. If it is too large to broadcast, a left join reads `rows` twice.
    """
    stored = measure(lookup_df)
    if stored.bytes <= broadcast_bytes(rows.sparkSession):
        return lookup_join(rows, broadcast(stored.rows), on, how)
    key_sql = f"xxhash64({_common_type_keys_sql(rows, lookup_df, on)}) AS _key"
    flagged_df = _with_bloom_flag(
        rows.selectExpr("*", key_sql), stored.rows.selectExpr(key_sql), stored.count
    )
    candidates_df, unmatched_df = (
        flagged_df.where(condition).drop("_key", "_passes")
        for condition in ("_passes", "NOT _passes")
    )
    joined_df = lookup_join(candidates_df, stored.rows, on, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def probe_join(
    probes: DataFrame,
    postings: DataFrame,
    probe_bytes: float,
    stored: bool = False,
    count: int = 0,
) -> DataFrame:
    """Join `probes` on the hashed `_key` column to a large `postings` table in which most rows have no match.

    `probe_bytes` is an upper bound on the size of `probes`, and `stored` indicates that they are cheap to reread.
    `count` is their approximate row count, if known.
    If the probes can be broadcast, the postings are never written. Otherwise, Bloom filters drop nearly
    all unmatched postings, and the rest are broadcast or shuffled.
    """
    broadcast_limit = broadcast_bytes(probes.sparkSession)
    if probe_bytes <= broadcast_limit:
        return postings.join(broadcast(probes), "_key")
    probes = probes if stored else materialize(probes)
    count = count or probes.count()
    num_filters = max(1, min(math.ceil(count / SIEVE_KEYS), MAX_BLOOM_FILTERS))
    shard_conditions = (
        [f"pmod(_key, {num_filters}) = {index}" for index in range(num_filters)]
        if num_filters > 1
        else ["true"]
    )
    shards = [
        measure(
            bloom_filter_by_key(
                postings.where(condition), probes.where(condition), count // num_filters
            )
        )
        for condition in shard_conditions
    ]
    filtered_postings = reduce(DataFrame.union, (shard.rows for shard in shards))
    filtered_count = sum(shard.count for shard in shards)
    if sum(shard.bytes for shard in shards) <= broadcast_limit:
        return probes.join(broadcast(filtered_postings), "_key")
    if count > SIZE_IMBALANCE_RATIO * filtered_count:
        probes = materialize(
            bloom_filter_by_key(probes, filtered_postings, filtered_count)
        )
    return spread_join(filtered_postings, probes, ["_key"])
