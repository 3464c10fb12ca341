"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

N-grams are globally ordered by their 64-bit hashes and partitioned into fragments (Rong et al., "Fast
and scalable distributed set similarity joins for big data analytics", 2017). Each fragment identifies its
shared n-grams; the rest, which are the majority, only contribute to the set size. A pair's overlap is
computed per fragment and summed. Prefix and positional filters prune candidate pairs without
introducing false negatives. Identical texts are deduplicated before the join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from crossweave.functions.sql import other
from crossweave.llm.columns import (
    stashed_columns_sql,
    digest_sql,
    restore_columns,
    row_hash_sql,
    stash_columns,
)
from crossweave.llm.kernels.shingles import (
    MESSAGE_SCHEMA,
    SHINGLE_SETS_SCHEMA,
    answer,
    emit_count_requests,
    build_ordered_shingle_sets,
)
from crossweave.llm.union_find import (
    CROSS_COMPONENT_CONDITION,
    with_other_prefix,
    find_roots,
    merge_roots,
    find_unresolved_members,
    with_root,
)
from crossweave.operators.joins import broadcast_if_small, lookup_join, spread_join
from crossweave.scratch import (
    MaterializedTable,
    materialize_scoped,
    materialize,
    measure,
    task_count,
)

# Bytes of text per fragment (about two million n-grams). Each fragment is counted in a single task.
FRAGMENT_BYTES = 12 << 20
_TEXT_KEY = ["digest", "digest2"]


@dataclass(frozen=True)
class Shingling:
    """Configuration for shingling and the similarity threshold.

    Two texts are linked if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%.
    ASCII letters are lowercased. A text with fewer words forms a single shingle; a text with no words has no
    shingles and no links. Overlaps are computed in `fragments` parts, which affects only performance.
    """

    words: int = 5
    percent: int = 75
    fragments: int = 8

    def __post_init__(self):
        if min(self.words, self.fragments) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Sizes must be positive and the percentage in (0, 100]: {self}"
            )


def near_duplicate_groups(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (lowest id in the connected component) and `group_size` to each row of `docs`.

    Groups are the connected components of the full similarity graph, but a group of n near duplicates takes
    only about n comparisons because pairs that are already connected are skipped.

    Null text is treated as empty, and texts are never truncated. Rows are grouped by text, so duplicate rows
    share a group while rows that only share an id do not. `component_id` is null only if the group has no non-null
    id. Empty input yields no rows. Input columns with the same names as the output columns are overwritten.
    """
    grouped = _assign_duplicate_groups(_with_text_digest(docs, doc_id, text), shingling)
    return restore_columns(
        grouped, {name: name for name in ("n_shingles", "component_id", "group_size")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the lowest id, with ties broken by lowest row hash."""
    candidates = _assign_duplicate_groups(
        _with_text_digest(docs, doc_id, text), shingling
    ).where("doc_id <=> component_id")
    min_hash_row = expr(
        f"min_by(struct({', '.join(stashed_columns_sql(candidates))}), {row_hash_sql(candidates)}) AS winner"
    )
    representatives = (
        candidates.where("group_size > 1")
        .groupBy("root")
        .agg(min_hash_row)
        .select("winner.*")
    )
    return restore_columns(
        candidates.where("group_size = 1")
        .selectExpr(*stashed_columns_sql(candidates))
        .union(representatives),
        {},
    )


def near_duplicate_pairs(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each linked pair of distinct texts once, as `doc_id`, `other_doc_id`, `overlap` and `jaccard`.

    A text is identified by the lowest id among its exact duplicates. A group of n near duplicates can produce
    O(n^2) pairs; `near_duplicate_groups` finds the groups without enumerating them.
    """

    def find_links() -> DataFrame:
        index = _PrefixIndex(_with_text_digest(docs, doc_id, text), shingling)
        pairs = spread_join(
            index.members, with_other_prefix(index.members), ["bucket"]
        ).where("node < other_node")
        doc_ids = index.texts.rows.join(index.sets, _TEXT_KEY).select(
            "node", "first_id"
        )
        links = lookup_join(
            lookup_join(index.verified(pairs), doc_ids, ["node"]),
            with_other_prefix(doc_ids),
            ["other_node"],
        )
        sorted_ids_sql = "array_sort(array(first_id, other_first_id))"
        return links.selectExpr(
            f"{sorted_ids_sql}[0] AS doc_id",
            f"{sorted_ids_sql}[1] AS other_doc_id",
            "overlap",
            "jaccard",
        )

    return materialize_scoped(docs.sparkSession, find_links).rows


class _PrefixIndex:
    """Inverted index on prefix shingles: distinct `texts`, their materialized shingle `sets`, and bucket `members`."""

    def __init__(self, rows: DataFrame, shingling: Shingling):
        self._percent = shingling.percent
        self.texts = measure(
            rows.groupBy(*_TEXT_KEY).agg(
                expr("min(doc_id) AS first_id"),
                expr("count(*) AS copies"),
                expr("max(octet_length(text)) AS n_bytes"),
            ),
            total="coalesce(sum(n_bytes), 0)",
        )
        self.sets = materialize_scoped(
            rows.sparkSession, lambda: _build_shingle_sets(rows, self.texts, shingling)
        ).rows
        candidate_sets = self.sets.where("size(prefix) > 0")
        # `rest` counts the set's shingles from this position on. A bucket's pivot is the text with the highest `typical`.
        self.members = candidate_sets.selectExpr(
            "*", "posexplode(prefix) AS (place, bucket)"
        ).selectExpr(
            "bucket",
            "node",
            "n_shingles AS size",
            "n_shared - place AS rest",
            "shiftleft(1000000 * n_shared DIV n_shingles, 32) + pmod(digest, 4294967296) AS typical",
        )
        segments = candidate_sets.selectExpr(
            "node", "posexplode(segments) AS (fragment, segment)"
        )
        self._segments = segments.where("size(segment) > 0")

    def can_link_sql(self, overlap: str, size: str, other_size: str) -> str:
        return f"{100 + self._percent} * {overlap} >= {self._percent} * ({size} + {other_size})"

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the member pairs whose overlap, summed over all fragments, meets the Jaccard threshold.

        A pair shares no shingles before its first common bucket, so the smaller `rest` there bounds its overlap.
        """
        pair_columns = ["node", "size", "other_node", "other_size"]
        candidates = pairs.where(
            self.can_link_sql("least(rest, other_rest)", "size", "other_size")
        )
        other_segments = self._segments.toDF("other_node", "fragment", "other_segment")
        candidate_segments = lookup_join(
            candidates.select(*pair_columns).distinct(),
            self._segments,
            ["node"],
            "inner",
        )
        return (
            lookup_join(
                candidate_segments, other_segments, ["other_node", "fragment"], "inner"
            )
            .groupBy(*pair_columns)
            .agg(expr("sum(size(array_intersect(segment, other_segment))) AS overlap"))
            .where(self.can_link_sql("overlap", "size", "other_size"))
            .selectExpr(
                "node",
                "other_node",
                "overlap",
                "overlap / (size + other_size - overlap) AS jaccard",
            )
        )


def _with_text_digest(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = stash_columns(docs, doc_id=doc_id, text=text).withColumn(
        "text", expr("coalesce(string(text), '')")
    )
    return rows.selectExpr("*", *digest_sql("text"))


def _build_shingle_sets(
    rows: DataFrame, texts: MaterializedTable, shingling: Shingling
) -> DataFrame:
    """Build one shingle set with a `node` id per distinct text. Only duplicated texts are shuffled for deduplication."""
    duplicate_keys = broadcast_if_small(
        measure(texts.rows.where("copies > 1").select(*_TEXT_KEY))
    )
    rows = rows.select(*_TEXT_KEY, "text")
    distinct_texts = lookup_join(rows, duplicate_keys, _TEXT_KEY, "anti").union(
        lookup_join(rows, duplicate_keys, _TEXT_KEY, "semi").dropDuplicates(_TEXT_KEY)
    )
    num_fragments = task_count(
        rows.sparkSession, texts.figures["total"], least=1 << 20, most=FRAGMENT_BYTES
    )
    shingle_size = shingling.words
    percent = shingling.percent
    num_segments = shingling.fragments
    # Sort so that a retried task produces the same batches as an earlier attempt whose output was already read.
    return (
        distinct_texts.sortWithinPartitions(*_TEXT_KEY)
        .mapInArrow(
            lambda batches: emit_count_requests(batches, shingle_size, num_fragments),
            MESSAGE_SCHEMA,
        )
        .groupBy("fragment")
        .applyInArrow(answer, MESSAGE_SCHEMA)
        .groupBy("batch")
        .applyInArrow(
            lambda messages: build_ordered_shingle_sets(
                messages, percent, num_segments
            ),
            SHINGLE_SETS_SCHEMA,
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_connected_components(index: _PrefixIndex) -> MaterializedTable:
    """Compare each member with its bucket's pivot, then verify every pair that could still merge two components."""
    buckets = measure(
        index.members.groupBy("bucket")
        .agg(
            expr("max_by(struct(node, size, rest), typical) AS pivot"),
            expr("count(*) AS n"),
            expr("min(size) AS smallest"),
        )
        .where("n > 1")
    )
    members = lookup_join(
        index.members, broadcast_if_small(buckets), ["bucket"], "inner"
    )
    pivot_pairs = members.selectExpr(
        "*", *(f"pivot.{name} AS {other(name)}" for name in ("node", "size", "rest"))
    )
    roots = find_roots(
        index.verified(pivot_pairs.where("node != other_node")).select(
            "node", "other_node"
        )
    )

    candidates = members.where(
        f"n > 2 AND node != pivot.node AND {index.can_link_sql('rest', 'size', 'smallest')}"
    )
    unresolved = measure(
        find_unresolved_members(
            candidates.select("bucket", "node", "size", "rest"), roots
        )
    )
    if not unresolved.count:
        return roots
    pairs = spread_join(
        unresolved.rows.where("outsider"),
        with_other_prefix(unresolved.rows),
        ["bucket"],
    )
    return merge_roots(
        roots,
        index.verified(pairs.where(CROSS_COMPONENT_CONDITION)).select(
            "node", "other_node"
        ),
    )


def _assign_duplicate_groups(rows: DataFrame, shingling: Shingling) -> DataFrame:
    def build_groups() -> DataFrame:
        index = _PrefixIndex(rows, shingling)
        nodes = with_root(
            index.sets.select(*_TEXT_KEY, "n_shingles", "node"),
            _find_connected_components(index),
        )
        texts = materialize(nodes.join(index.texts.rows, _TEXT_KEY))
        group_stats = texts.groupBy("root").agg(
            F.min("first_id").alias("lowest_id"), F.sum("copies").alias("n_rows")
        )
        return lookup_join(texts, group_stats, ["root"]).select(
            *_TEXT_KEY, "n_shingles", "root", "lowest_id", "n_rows"
        )

    return lookup_join(
        rows,
        broadcast_if_small(materialize_scoped(rows.sparkSession, build_groups)),
        _TEXT_KEY,
    ).selectExpr(
        "*",
        "IF(n_shingles = 0, doc_id, lowest_id) AS component_id",
        "IF(n_shingles = 0, 1, n_rows) AS group_size",
    )
