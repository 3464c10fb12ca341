"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. Convert weights to token targets. A source too small to fill its share is capped, and the
   shortfall is redistributed to the others.
2. Divide the mix into fixed-size blocks, grouped into shards. Assign each block to the source with
   the highest quotient target / (2 * blocks so far + 1), which gives every shard integer quotas.
3. Shuffle each source's documents by seed and treat them as a circular sequence (a ring) of blocks.
   Quotas take consecutive blocks from a seeded offset, so no text repeats until the source is
   exhausted, and documents are split only at quota boundaries.

Only the table with one row per source is ever sorted globally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crossweave.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    restore_columns,
    row_hash_sql,
    stash_columns,
)
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.scratch import MaterializedTable, measure
from crossweave.settings import shuffle_tasks

_RESULT_COLUMNS = ("source_size", "target", "place", "shard", "start", "length")


@dataclass(frozen=True)
class MixPlan:
    """Mixing settings. The output has `share` times the input tokens and uses each source at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: float = 3.0
    block_tokens: int = 32
    shard_blocks: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if min(self.share, self.max_epochs, self.block_tokens, self.shard_blocks) <= 0:
            raise ValueError(f"Everything but the seed must be positive: {self}")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    plan: MixPlan = MixPlan(),
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Sample token spans from `docs` to match the source weights, returning one row per span.

    `size` is the token count column, and `weights` has the columns `source` and `weight`. Each span has
    a `shard`, plus a `start` and `length` in tokens. An unsampled document appears once, with length 0
    and a null shard. All rows also have `source_size`, their source's `target`, and `place`, the document's
    index within its source. A source's span lengths sum to its target, to within about one block.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple
    weights for a source are summed. A null or negative size counts as 0. Duplicate rows are separate
    documents. Quotient ties are broken by ascending source, nulls last. The result depends only on the rows
    and the seed, not on partitioning. Empty input returns no rows. Input columns with the same names as the
    output columns are overwritten.
    `docs` is scanned twice.
    """
    slice_bits = (8 * shuffle_tasks(docs.sparkSession)).bit_length()
    rows = stash_columns(docs, source=source, size=size).withColumn(
        "size", expr("greatest(bigint(size), 0)")
    )
    rows = rows.selectExpr("*", f"{row_hash_sql(rows, plan.seed)} AS draw")
    # Sort each source in slices by hash prefix, so a large source is distributed across all tasks.
    rows = rows.selectExpr("*", f"shiftright(draw, {64 - slice_bits}) AS slice")
    source_window = "OVER (PARTITION BY source ORDER BY slice)"
    slices = measure(
        rows.groupBy("source", "slice")
        .agg(expr("sum(size) AS tokens"), expr("count(*) AS docs"))
        .selectExpr(
            "*",
            *(
                f"sum({name}) {source_window} - {name} AS {name}_before"
                for name in ("tokens", "docs")
            ),
        )
    )
    sizes = slices.rows.groupBy("source").agg(expr("sum(tokens) AS source_size"))
    targets = measure(
        compute_source_targets(sizes, weights, plan), total="coalesce(sum(target), 0)"
    )
    total_tokens = targets.figures["total"]
    # Documents are range-joined to quotas by binning the ring into cells about one quota wide.
    sources = targets.select(
        "source",
        "source_size",
        "target",
        f"{plan.block_tokens} * ceil({plan.shard_blocks} * target / {max(total_tokens, 1)}D + 1) AS cell_tokens",
        f"{plan.block_tokens} * pmod(xxhash64({plan.seed}, source), source_size DIV {plan.block_tokens} + 1) AS origin",
    )
    apportioned = apportion(
        targets.rows, round(total_tokens / plan.block_tokens), plan.shard_blocks
    )
    quotas = measure(_explode_quota_cells(apportioned, sources, plan))

    slice_window = (
        "OVER (PARTITION BY source, slice ORDER BY draw, size ROWS UNBOUNDED PRECEDING)"
    )
    with_running_totals = rows.selectExpr(
        "*",
        f"sum(size) {slice_window} AS tokens_so_far",
        f"count(*) {slice_window} AS docs_so_far",
    )
    with_slice_offsets = lookup_join(
        with_running_totals, broadcast_if_small(slices), ["source", "slice"]
    )
    positioned_docs = lookup_join(
        with_slice_offsets, broadcast_if_small(sources), ["source"]
    ).selectExpr(
        "*",
        "tokens_before + tokens_so_far - size AS position",
        "docs_before + docs_so_far - 1 AS place",
    )
    return restore_columns(
        _split_into_spans(positioned_docs, quotas, plan),
        {name: name for name in _RESULT_COLUMNS},
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, plan: MixPlan
) -> DataFrame:
    """Compute the token `target` for each `source` from its `source_size` and weight.

    Uses water-filling: each target is min(cap, level * weight) for a common level. Sources reach their
    caps in ascending order of size / weight, and the level is the maximum implied by any prefix of that order.
    """
    source_weights = (
        weights.groupBy("source")
        .agg(expr("double(sum(weight)) AS weight"))
        .where("weight > 0")
    )
    order_by = "ORDER BY source_size / weight NULLS LAST, source"
    caps_before = f"coalesce(sum(cap) OVER ({order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = (
        "sum(weight) OVER (ORDER BY source_size / weight DESC NULLS FIRST, source DESC)"
    )
    return (
        lookup_join(sizes, source_weights, ["source"])
        .selectExpr("*", f"{plan.max_epochs}D * source_size AS cap")
        .selectExpr(
            "*",
            f"({plan.share}D * sum(source_size) OVER () - {caps_before}) / {remaining_weight} AS level",
        )
        .selectExpr(
            "source",
            "source_size",
            "least(cap, coalesce(weight * max(level) OVER (), 0)) AS target",
        )
    )


def apportion(targets: DataFrame, blocks: int, shard_blocks: int) -> DataFrame:
    """Allocate `blocks` by Sainte-Laguë, returning the `quota` and `blocks_before` per `source` and `shard`.

    The method is monotone: allocating more blocks never reduces a source's count. The cumulative total at
    each shard boundary can therefore be apportioned independently, and a quota is the difference between
    consecutive boundaries. The cutoff quotient has known bounds, so only the few within them are ranked.
    """
    shares = targets.where("target > 0").selectExpr(
        "source",
        "target",
        "target / sum(target) OVER () AS share",
        "count(*) OVER () / 2 AS margin",
    )
    shard_ends = shares.selectExpr(
        "*", f"explode(sequence(0, {max(blocks - 1, 0) // shard_blocks})) AS shard"
    )
    shard_ends = shard_ends.repartition("shard").selectExpr(
        "*", f"least((shard + 1L) * {shard_blocks}, {blocks}) AS seats"
    )
    lower_bounds = shard_ends.selectExpr(
        "*", "greatest(floor(share * (seats - margin) - 0.5), 0) AS sure"
    )
    candidates = lower_bounds.selectExpr(
        "*", "seats - sum(sure) OVER (PARTITION BY shard) AS open"
    ).selectExpr(
        "*", "explode(sequence(sure, ceil(share * (seats + margin) + 0.5))) AS held"
    )
    rank = "row_number() OVER (PARTITION BY shard ORDER BY target / (2 * held + 1) DESC, source NULLS LAST)"
    return (
        candidates.selectExpr("shard", "source", "sure", f"{rank} <= open AS won")
        .groupBy("shard", "source")
        .agg(expr("min(sure) + count_if(won) AS blocks"))
        .selectExpr(
            "*",
            "lag(blocks, 1, 0) OVER (PARTITION BY source ORDER BY shard) AS blocks_before",
        )
        .selectExpr(
            "shard", "source", "blocks - blocks_before AS quota", "blocks_before"
        )
        .where("quota > 0")
    )


def word_span_sql(text: str, start: str, length: str) -> str:
    """Build SQL that extracts `length` words from word index `start`, preserving the whitespace between them."""
    words = f"regexp_extract_all({text}, r'{WORD_PATTERN}{WHITESPACE_PATTERN}*', 0)"
    return f"rtrim(' \\t\\n\\u000B\\u000C\\r', concat_ws('', slice({words}, int({start}) + 1, int({length}))))"


def _explode_quota_cells(
    quotas: DataFrame, sources: MaterializedTable, plan: MixPlan
) -> DataFrame:
    """Convert each quota to a token range [`low`, `high`) on its source's ring, with one row per `cell` it overlaps."""
    ranges = lookup_join(quotas, broadcast_if_small(sources), ["source"]).selectExpr(
        "*",
        f"blocks_before * {plan.block_tokens} AS low",
        f"least((blocks_before + quota) * {plan.block_tokens}, floor({plan.max_epochs}D * source_size)) AS high",
    )
    cells = "explode(sequence(low DIV cell_tokens, (high - 1) DIV cell_tokens)) AS cell"
    return ranges.where("low < high").selectExpr(
        "source", "shard", "low", "high", cells
    )


def _split_into_spans(
    positioned_docs: DataFrame, quotas: MaterializedTable, plan: MixPlan
) -> DataFrame:
    """Intersect each document's token range in each epoch with the quotas. Epoch -1 covers the document straddling the origin."""
    sampled_tokens = measure(
        quotas.rows.groupBy("source").agg(expr("max(high) AS taken"))
    )
    position = "pmod(position - origin, greatest(source_size, 1))"
    epoch_offsets = f"transform(sequence(-1, {math.ceil(plan.max_epochs) - 1}), epoch -> {position} + epoch * source_size)"
    cells = "sequence(greatest(turn, 0) DIV cell_tokens, (least(turn + size, taken) - 1) DIV cell_tokens)"
    doc_cells = (
        lookup_join(positioned_docs, broadcast_if_small(sampled_tokens), ["source"])
        .selectExpr(
            "*",
            f"explode_outer(filter({epoch_offsets}, at -> size > 0 AND at + size > 0 AND at < taken)) AS turn",
        )
        .selectExpr("*", f"explode_outer(IF(turn IS NULL, NULL, {cells})) AS cell")
    )
    span_start = "greatest(turn, low)"
    span_end = "least(turn + size, high)"
    return (
        lookup_join(doc_cells, broadcast_if_small(quotas), ["source", "cell"])
        .where(
            f"turn IS NULL OR {span_start} < {span_end} AND {span_start} DIV cell_tokens = cell"
        )
        .selectExpr(
            "*",
            f"{span_start} - turn AS start",
            f"coalesce({span_end} - {span_start}, 0) AS length",
        )
    )
