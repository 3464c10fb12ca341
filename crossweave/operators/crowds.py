"""Detect dense groups of similar names, such as "Solar Park 1041", in which very many pairs meet a similarity cutoff.

Searches handle these groups separately to avoid enumerating all of their pairs. Group assignment
affects only the performance of a search, never its result.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from crossweave.functions.sql import other, quoted
from crossweave.functions.text import clean_name_sql
from crossweave.operators.components import ConnectedComponents
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.similarity import similar_pairs
from crossweave.scratch import measure

# Approximate minimum size of a dense group, whose names differ only in digits or in one short word.
CROWD = 160
# Dense groups are detected on a 1-in-N sample of the names.
SPOTTING = 8

_HAS_MULTIPLE_NODES = "coalesce(min(node) < max(node), false)"


class DenseNameGroups:
    """Dense groups of similar names in column `on` of `names`. Falsy if there are none.

    Each group ID is a leaf of a binary tree whose root is numbered 1. Groups that hash to the same
    ID are treated as one group.
    """

    def __init__(self, names: DataFrame, on: str):
        sample_df = _with_fingerprints(
            names.where(f"pmod(xxhash64({quoted(on)}), {SPOTTING}) = 0"), on
        )
        example_expr = expr(
            f"min(regexp_replace({quoted(on)}, '[0-9]', '0')) AS example"
        )
        fingerprint_counts = sample_df.groupBy("_outline").agg(
            expr("count(*) AS _size"), example_expr
        )
        frequent_fingerprints = fingerprint_counts.where(
            f"_size * {SPOTTING} >= {CROWD}"
        )
        self._outlines = measure(
            frequent_fingerprints.selectExpr("*", "xxhash64(example) AS node"),
            several=_HAS_MULTIPLE_NODES,
        )
        self._on, self._depth = on, self._outlines.count.bit_length()

    def __bool__(self) -> bool:
        return self._outlines.count > 0

    @property
    def are_several(self) -> bool:
        return self._outlines.figures["several"]

    @property
    def examples(self) -> DataFrame:
        """Each group's `node` ID and a representative `example` name, with all digits replaced by 0."""
        return self._outlines.rows.select("node", "example").distinct()

    def united(self, edges: DataFrame) -> DenseNameGroups:
        """Return a copy with connected groups merged. `edges` holds pairs of `node` IDs from `examples`."""
        merged = copy(self)
        labelled_df = ConnectedComponents(edges).label(self._outlines.rows, "node")
        merged._outlines = measure(
            labelled_df.drop("node").withColumnRenamed("component", "node"),
            several=_HAS_MULTIPLE_NODES,
        )
        return merged

    def members(self, names: DataFrame) -> DataFrame:
        """Return each distinct name that matches a group, with the ID of its largest matching group as `_crowd`."""
        num_leaves = 1 << self._depth
        largest_group_sql = "max(struct(_size, _node))._node"
        fingerprints = broadcast_if_small(
            self._outlines.select("_outline", "_size", "node AS _node")
        )
        matched_df = lookup_join(
            _with_fingerprints(names, self._on), fingerprints, ["_outline"], "inner"
        )
        return matched_df.groupBy(quoted(self._on)).agg(
            expr(f"{num_leaves} + pmod({largest_group_sql}, {num_leaves}) AS _crowd")
        )

    def pairs_across(
        self,
        left: DataFrame,
        right: DataFrame,
        cutoff: int,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the `similar_pairs` of two DataFrames, excluding pairs within the same dense group.

        Both inputs need a `_crowd` column, which is null for ungrouped names. Blocking ensures that intra-group
        pairs are never generated: a right name is indexed under each node on the path from its group to the root,
        and a left name probes the sibling of each. The root's sibling, 0, holds the ungrouped names.
        """

        def explode_blocking_keys(
            df: DataFrame, ungrouped_keys: str, sibling_mask: int
        ) -> DataFrame:
            nodes_sql = ", ".join(
                f"shiftright(_crowd, {level}) ^ {sibling_mask}"
                for level in range(self._depth + 1)
            )
            return df.selectExpr(
                "*",
                f"explode(IF(_crowd IS NULL, array({ungrouped_keys}), array({nodes_sql}))) AS _lane",
            )

        join_inputs = (
            explode_blocking_keys(left, "0L, 1L", 1),
            explode_blocking_keys(right, "0L", 0),
        )
        return similar_pairs(*join_inputs, self._on, cutoff, ["_lane"], where).drop(
            "_lane", other("_lane")
        )


def _with_fingerprints(names: DataFrame, on: str) -> DataFrame:
    """Return one row per name and fingerprint (`_outline`).

    A fingerprint is a hash of the name's words without digits, either in full or with one short word omitted.
    """
    words_sql = f"array_remove(split({clean_name_sql(quoted(on))}, '[ 0-9]'), '')"
    hash_sql = "aggregate(_words, 0L, (mixed, word) -> mixed ^ xxhash64(word))"
    tokenized_df = names.selectExpr(
        quoted(on), f"{words_sql} AS _words", f"{hash_sql} AS _all"
    )
    short_words_sql = (
        f"filter(_words, word -> 5 * length(word) <= length({quoted(on)}))"
    )
    fingerprints_sql = f"array_distinct(array_append(transform({short_words_sql}, word -> _all ^ xxhash64(word)), _all))"
    return tokenized_df.selectExpr(
        quoted(on), f"explode_outer({fingerprints_sql}) AS _outline"
    )
