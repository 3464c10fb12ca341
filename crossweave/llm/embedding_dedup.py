"""Near-duplicate embedding detection using multi-pass sorted random projections.

Each pass sorts all vectors by a key of random-hyperplane hash bits, which places similar vectors close
together, and compares each vector with a bounded window of its successors (Charikar, "Similarity
estimation techniques from rounding algorithms", 2002). A run of vectors that share a hash prefix and exceeds
the window is split recursively by the following bits. All-pairs comparison is used only for dense runs, which
do not split because the similarity of their vectors is already around the threshold.

The longer the prefix needed to fit a vector's run in the window, the more likely a pass is to miss one of its
neighbors. This miss probability is tracked per vector (Aumueller et al., "PUFFINN", 2019). Vectors for which it
stays too high, e.g. when embeddings share a common direction, go through additional passes among themselves.

The sorted vectors are partitioned into blocks by rank rather than by key, and a task compares at most two blocks
at a time. It returns link counts and a spanning forest, so the links of a dense cluster are never enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    concat,
    expr,
    monotonically_increasing_id,
)

from crossweave.llm.columns import digest_sql, restore_columns, stash_columns
from crossweave.llm.kernels.projections import (
    KEY_BITS,
    find_cell_links,
    compute_miss_probabilities,
    sort_keys,
)
from crossweave.llm.union_find import find_roots, with_root
from crossweave.operators.joins import broadcast_if_small, lookup_join
from crossweave.operators.ordered import BlockedWindow
from crossweave.scratch import (
    MaterializedTable,
    materialize_scoped,
    materialize,
    measure,
    release,
)
from crossweave.settings import shuffle_tasks

# Step, in hash bits, between the prefix lengths at which runs are evaluated.
RUN_STEP = 2
# A run is dense if at least as many pairs collide on the next FEW_BITS and MANY_BITS bits as expected for pairs
# at the threshold. The short check shows that most of the run is similar; the long one rules out chance collisions.
FEW_BITS, MANY_BITS = 8, 32
# Number of segments per window when profiling a sort order. Only the first and last key of each segment are read.
SEGMENTS = 4

_VECTOR_KEY = ["digest", "digest2"]
_RUN_KEY = ["pass", "dimension", "bits", "prefix"]
_SEGMENT_KEY = ["pass", "segment"]
_CELL_KEY = ["pass", "host_block", "guest_block"]
_IS_VALID_VECTOR_SQL = "forall(vector, x -> coalesce(abs(double(x)) < double('inf'), false)) AND exists(vector, x -> x != 0)"


@dataclass(frozen=True)
class ProjectionSearch:
    """Configuration for the sorted-projection similarity search.

    Two vectors are linked if their cosine similarity is at least `threshold` and some pass places them at most
    `window` ranks apart or in the same dense run.

    The initial number of passes is enough to find a pair at the threshold with probability `recall` among uniformly
    distributed vectors, and at least `min_passes`. Vectors whose conservative recall estimate is then below
    `least_recall` get additional passes until it reaches `recall`. Passes run `wave` at a time, which bounds the
    number of vector copies on disk, in blocks of `block` vectors.
    """

    threshold: float = 0.9
    window: int = 256
    recall: float = 0.99
    least_recall: float = 0.95
    min_passes: int = 12
    wave: int = 3
    block: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 1 <= self.window <= self.block
            and self.wave >= 1
        ):
            raise ValueError(
                f"Threshold and recall must lie in (0, 1), and a window must fit in a block: {self}"
            )

    @property
    def agreement(self) -> float:
        """The probability that a pair at the threshold collides on a single hash bit."""
        return 1 - math.acos(self.threshold) / math.pi

    def passes(self, vectors: int) -> int:
        """Return the initial number of passes for the given vector count.

        A pair is compared if it shares a hash prefix long enough to narrow all vectors down to one window.
        """
        if vectors <= self.window + 1:
            return 1
        collision_prob = self.agreement ** math.log2(vectors / self.window)
        return max(
            self.min_passes,
            math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob)),
        )


def deduplicate_embeddings(
    vectors: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Add `n_links` (direct link count), `component_id` (lowest id in the connected component) and `kept` to each row.

    Cosine similarity is computed in double precision, and pairs below the threshold are never linked. Identical
    vectors are always linked and are deduplicated before the search. Recall in a dense cluster is as high as
    elsewhere, but the running time is quadratic in the cluster size.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Duplicate rows count as separate vectors. `kept` is true when the row's id
    equals `component_id`, which is null only if the component has no non-null id. Empty input yields no rows.
    Input columns with the same names as the output columns are overwritten.
    """
    rows = stash_columns(vectors, vec_id=vec_id, vector=vector).withColumn(
        "vector", expr(f"IF({_IS_VALID_VECTOR_SQL}, vector, NULL)")
    )
    rows = rows.selectExpr("*", *digest_sql("vector"))
    linked = materialize_scoped(
        vectors.sparkSession,
        lambda: _find_linked_vectors(rows.where("vector IS NOT NULL"), search),
    )
    component_sql = "coalesce(lowest_id, vec_id)"
    return restore_columns(
        lookup_join(rows, broadcast_if_small(linked), _VECTOR_KEY),
        {
            "n_links": "coalesce(n_links, 0)",
            "component_id": component_sql,
            "kept": f"vec_id <=> {component_sql}",
        },
    )


def _find_linked_vectors(rows: DataFrame, search: ProjectionSearch) -> DataFrame:
    """Return each distinct vector that has links, with its link count and the lowest id in its component."""
    distinct_vectors = measure(
        rows.groupBy(*_VECTOR_KEY)
        .agg(
            any_value("vector").alias("vector"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    links = reduce(DataFrame.union, _find_verified_links(distinct_vectors, search))
    nodes = distinct_vectors.rows.drop("vector")
    degrees = links.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    link_counts = nodes.join(degrees, "node", "left").selectExpr(
        "*", "coalesce(neighbours, 0) + copies - 1 AS n_links"
    )
    members = materialize(
        with_root(
            link_counts.where("n_links > 0"), find_roots(links.select("node", "root"))
        )
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    return lookup_join(members, component_ids, ["root"]).select(
        *_VECTOR_KEY, "n_links", "lowest_id"
    )


def _find_verified_links(
    distinct_vectors: MaterializedTable, search: ProjectionSearch
) -> Iterator[DataFrame]:
    """Yield the verified links of all passes. A node's `neighbours` sum to its degree; each `root` is connected to it.

    Each round doubles the total number of passes. A pair meets the recall target once either of its vectors does, so
    only at-risk vectors enter the next round. Once so few remain that it costs no more, all their pairs are compared.
    """
    empty_places_sql = "CAST(array() AS array<struct<pass: int, rank: bigint, since: bigint, reach: bigint>>) AS places"
    vectors = distinct_vectors.rows.selectExpr(
        "node", "digest", "vector", "copies", empty_places_sql, "1D AS risk"
    )
    count = distinct_vectors.count
    at_risk_sql = f"risk > {1 - search.least_recall}D"
    passes, is_whole = range(search.passes(count)), count <= search.window + 1
    while True:
        places = _places(vectors, count, passes, search, is_whole)
        ranked = measure(
            _with_pass_positions(vectors, places, passes, search),
            at_risk=f"count_if({at_risk_sql})",
        )
        release(places)
        yield from (
            _find_round_links(ranked.rows, first_pass, search)
            for first_pass in passes[:: search.wave]
        )
        vectors = ranked.rows.where(at_risk_sql)
        count = ranked.figures["at_risk"]
        if is_whole or count < 2:
            return
        is_whole = count <= 2 * search.window * passes.stop
        at_risk_sql = f"risk > {1 - search.recall}D"
        passes = range(passes.stop, passes.stop + (1 if is_whole else passes.stop))


def _with_pass_positions(
    vectors: DataFrame, places: DataFrame, passes: range, search: ProjectionSearch
) -> DataFrame:
    """Append each vector's positions in `passes` to its `places` and update its miss probability, `risk`."""
    seed, threshold = search.seed, search.threshold
    miss_prob_udf = arrow_udf(
        lambda vectors, depths: compute_miss_probabilities(
            vectors, depths, passes, seed, threshold
        ),
        "double",
    )
    updated_columns = {
        "places": concat("places", "new_places"),
        "risk": col("risk") * miss_prob_udf("vector", "depths"),
    }
    return (
        vectors.join(places, "node")
        .withColumns(updated_columns)
        .select(vectors.columns)
    )


def _find_round_links(
    ranked: DataFrame, first_pass: int, search: ProjectionSearch
) -> DataFrame:
    """Find the links in up to `search.wave` passes, starting at `first_pass`.

    Each vector is replicated to one cell (a pair of blocks) for every block that contains candidates for it.
    """
    block_size = search.block
    threshold = search.threshold
    return materialize(
        ranked.selectExpr(
            "*", f"inline(slice(places, {first_pass + 1}, {search.wave}))"
        )
        .selectExpr(
            "node",
            "vector",
            "copies",
            "pass",
            "rank",
            "slice(places.rank, 1, pass + 1) AS ranks",
            "slice(places.reach, 1, pass + 1) AS reaches",
            f"rank DIV {block_size} AS own",
            f"explode(sequence(since DIV {block_size}, reach DIV {block_size})) AS visited",
        )
        .selectExpr(
            "* EXCEPT (own, visited)",
            "least(own, visited) AS host_block",
            "greatest(own, visited) AS guest_block",
            "own <= visited AS is_host",
            "own >= visited AS is_guest",
        )
        .repartition(shuffle_tasks(ranked.sparkSession), *_CELL_KEY)
        .groupBy(*_CELL_KEY)
        .applyInArrow(
            lambda cell: find_cell_links(cell, threshold),
            "node long, neighbours long, root long",
        )
        .groupBy("node", "root")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _places(
    vectors: DataFrame,
    count: int,
    passes: range,
    search: ProjectionSearch,
    is_whole: bool,
) -> DataFrame:
    """Compute each node's positions (`new_places`) and the shared prefix lengths that guarantee a comparison (`depths`).

    In each `pass`, a node has a `rank` and is compared with the ranks from `since` to `reach`.
    """
    seed = search.seed
    window = count if is_whole else search.window
    keys = vectors.select("node", "digest", "vector").mapInArrow(
        lambda batches: sort_keys(batches, passes, seed),
        "node long, digest long, pass int, dimension int, key long",
    )
    blocked_window = BlockedWindow(["pass"], "key")
    unique_key_sql = "struct(dimension, key, xxhash64(digest, pass) AS tie) AS key"
    blocked_keys = blocked_window.cut(keys.selectExpr("pass", "node", unique_key_sql))
    numbered = blocked_window.running(blocked_keys, "sum", "1L", "rank")
    size = max(window // SEGMENTS, 1)
    rank_exprs = ["rank - 1 AS rank", f"(rank - 1) DIV {size} AS segment"]
    ranks = materialize(
        numbered.selectExpr("pass", "key.dimension", "key.key", "node", *rank_exprs)
    )
    release(blocked_keys)

    ends = ranks.where(f"rank % {size} IN (0, {size - 1}) OR rank = {count - 1}")
    segments = measure(_profile_segments(ends, size, window, search.agreement))
    lower_sql = f"greatest(least(rank - {window}, dense_start), 0) AS since"
    upper_sql = f"least(greatest(rank + {window}, dense_end), {count - 1}) AS reach"
    places = materialize(
        lookup_join(ranks, broadcast_if_small(segments), _SEGMENT_KEY)
        .groupBy("node")
        .agg(
            expr(
                f"sort_array(collect_list(struct(struct(pass, rank, {lower_sql}, {upper_sql}) AS place, bits))) AS found"
            )
        )
        .selectExpr("node", "found.place AS new_places", "found.bits AS depths")
    )
    release(ranks, segments.rows)
    return places


def _profile_segments(
    ends: DataFrame, size: int, window: int, collision_prob: float
) -> DataFrame:
    """Return each segment of `size` ranks with the rank range, `dense_start` to `dense_end`, of overlapping dense runs.

    `bits` is the shortest prefix length at which each vector in the segment is compared with all that share its prefix.
    """
    depths_sql = f"explode(sequence(0, {KEY_BITS - FEW_BITS}, {RUN_STEP})) AS bits"
    prefixes = ends.selectExpr("*", depths_sql).withColumn(
        "prefix", expr(f"shiftright(key, {KEY_BITS} - bits)")
    )
    range_aggs = [expr("min(first) AS first"), expr("max(last) AS last")]
    few_bits_sql, many_bits_sql = (
        f"least({extra_bits}, {KEY_BITS} - bits)"
        for extra_bits in (FEW_BITS, MANY_BITS)
    )
    expected_pairs_sql = f"sum(n) * (sum(n) - 1) * pow({collision_prob}D, {{}})".format
    # No bits are left to split a run at the end of the key. Treating it as dense gives every vector a depth.
    is_max_depth_sql = f"bits + {RUN_STEP} > {KEY_BITS - FEW_BITS}"
    is_similar_sql = f"sum(n * (n - 1)) >= {expected_pairs_sql(few_bits_sql)} AND sum(close_pairs) >= {expected_pairs_sql(many_bits_sql)}"
    runs = (
        prefixes.selectExpr(
            "*", f"segment * {size} AS first", f"(segment + 1) * {size} - 1 AS last"
        )
        .withColumn(
            "part", expr(f"shiftright(key, {KEY_BITS} - bits - {few_bits_sql})")
        )
        .groupBy(
            *_RUN_KEY,
            "part",
            expr(f"shiftright(key, {KEY_BITS} - bits - {many_bits_sql})"),
        )
        .agg(*range_aggs, expr("double(count(*)) AS n"))
        .groupBy(*_RUN_KEY, "part")
        .agg(*range_aggs, expr("sum(n * (n - 1)) AS close_pairs"), expr("sum(n) AS n"))
        .groupBy(_RUN_KEY)
        .agg(
            *range_aggs,
            expr(
                f"max(last) - min(first) > {window} AND {is_similar_sql} OR {is_max_depth_sql} AS is_dense"
            ),
        )
    )
    is_covered_sql = f"""run.first >= least((segment + 1) * {size} - 1 - {window}, dense_start)
        AND run.last <= greatest(segment * {size} + {window}, dense_end)"""
    return (
        lookup_join(prefixes, runs, _RUN_KEY)
        .groupBy(*_SEGMENT_KEY, "bits")
        .agg(
            *range_aggs,
            expr("min(IF(is_dense, first, NULL)) AS start"),
            expr("max(IF(is_dense, last, NULL)) AS end"),
        )
        .groupBy(_SEGMENT_KEY)
        .agg(
            F.min("start"),
            F.max("end"),
            expr("collect_list(struct(bits, first, last))"),
        )
        .toDF(*_SEGMENT_KEY, "dense_start", "dense_end", "runs")
        .selectExpr(
            "* EXCEPT (runs)",
            f"array_min(filter(runs, run -> {is_covered_sql}).bits) AS bits",
        )
    )
