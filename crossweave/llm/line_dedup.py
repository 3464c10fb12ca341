"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

1. Compute a MinHash signature over the character shingles of each distinct line and split it into bands.
2. Bucket lines by band hash. Drop singleton buckets, which are the vast majority.
3. Verify each member against its bucket's most frequent line (the pivot) by exact Jaccard similarity, and merge
   the matches with union-find. A bucket of a million near-duplicates thus needs only a million comparisons.
4. In buckets that still span multiple components, verify the remaining cross-component pairs.
   Oversized buckets, such as those of templated lines, are first split by prefix filtering on each line's
   rarest shingles, which is lossless. Matching lines that share a bucket always end up in the same component.
5. Keep the first line of each component. Only line numbers are joined back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, monotonically_increasing_id

from crossweave.llm.columns import (
    let_binding_sql,
    with_columns_evaluated_once,
    digest_sql,
    has_word_sql,
    lines_sql,
    restore_columns,
    stash_columns,
)
from crossweave.llm.union_find import (
    CROSS_COMPONENT_CONDITION,
    with_other_prefix,
    find_roots,
    merge_roots,
    find_unresolved_members,
    with_root,
)
from crossweave.operators.joins import (
    broadcast_if_small,
    lookup_join,
    probe_join,
    spread_join,
)
from crossweave.scratch import (
    MaterializedTable,
    materialize_scoped,
    materialize,
    measure,
    release,
)
from crossweave.settings import shuffle_tasks

# Shingles hashed per exploded row. More would make the generated code too large for the JVM to compile.
SHINGLES_PER_ROW = 32
SECTORS, SECTOR_BITS = 64, 24
# Stride between the start sectors of a band's hash functions. In a short line, one shingle is the minimum for a wide
# arc of the hash ring. Confining each band to two fifths of the ring stops that shingle from affecting every band,
# while each band still samples several shingles.
SECTOR_STEP = 9
# Sorting one shingle by frequency costs at least as much as this many pairwise bitmap comparisons.
PAIRS_PER_SHINGLE = 4
# Lines from each side of the join that are compared in one cell of a large bucket.
LINES_PER_CELL = 256
# Size, in 64-bit words, of the bitmap that prunes most pairs in a large bucket before verification.
BITMAP_WORDS = 64
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LineMatching:
    """MinHash LSH settings. Lines match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Shingles are `shingle` characters long, and a shorter line is a single shingle. A pair with similarity s
    is found with probability about 1 - (1 - s ** rows) ** bands: with the defaults, 99.5% at the threshold
    and 99.998% at 0.9. Recall is lower for short lines: at the threshold, it is about 96% for 32 characters
    and at least 92% for any length.
    """

    shingle: int = 8
    threshold: float = 0.8
    bands: int = 10
    rows: int = 4

    def __post_init__(self):
        if min(self.shingle, self.bands, self.rows) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Sizes must be positive and the threshold in (0, 1]: {self}"
            )
        if self.bands * self.rows > SECTORS:
            raise ValueError(f"A signature has at most {SECTORS} values: {self}")


def deduplicate_lines(
    docs: DataFrame,
    matching: LineMatching = LineMatching(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove near-duplicate lines from `text` across `docs`, keeping the first line of each group of matches.

    Returns every input row and adds `n_lines`, `n_removed` and `removed_lines` (zero-based line numbers).
    The first line is chosen by document id (nulls last), then text hash, then line number.

    Lines with no words are always kept, and null text stays null. Lines are compared in full, regardless
    of length. Rows with the same id and text are treated as one document and get the same result. Empty
    input returns no rows. Input columns with the same names as the output columns are overwritten.
    """
    rows = stash_columns(docs, doc_id=doc_id, text=text).selectExpr(
        "*", "xxhash64(text) AS text_hash"
    )
    removals = materialize_scoped(
        docs.sparkSession, lambda: _find_lines_to_remove(rows, matching)
    )
    with_removals = with_columns_evaluated_once(
        lookup_join(rows, broadcast_if_small(removals), _DOCUMENT_KEY),
        lines=lines_sql("text"),
        gone="coalesce(removed, array())",
    )
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i])"
    )
    return restore_columns(
        with_removals,
        {
            text: f"IF(removed IS NULL, text, concat_ws('\\n', {retained_lines}))",
            "n_lines": "bigint(coalesce(array_size(lines), 0))",
            "n_removed": "bigint(size(gone))",
            "removed_lines": "gone",
        },
    )


def _find_lines_to_remove(rows: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the line numbers to remove from each document."""
    lines = rows.selectExpr(
        *_DOCUMENT_KEY, f"posexplode({lines_sql('text')}) AS (line_no, line)"
    )
    lines = lines.where(has_word_sql("line")).selectExpr("*", *digest_sql("line"))

    signatures = materialize(
        _signatures(lines, matching).withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_bucket_members(signatures))
    candidates = (
        members.select("digest", "digest2", "node")
        .distinct()
        .selectExpr("*", "true AS is_candidate")
    )
    exact_duplicates = signatures.where("copies > 1").selectExpr(
        "digest", "digest2", "node", "false"
    )
    possible_duplicates = measure(
        candidates.union(exact_duplicates)
        .groupBy(col("digest").alias("_key"), col("digest2").alias("expected"), "node")
        .agg(expr("max(is_candidate) AS is_candidate"))
    )
    release(signatures)
    occurrences = materialize(
        probe_join(
            possible_duplicates.rows,
            lines.withColumnRenamed("digest", "_key"),
            possible_duplicates.bytes,
            stored=True,
        )
        .where("digest2 = expected")
        .selectExpr(
            *_DOCUMENT_KEY, "line_no", "node", "IF(is_candidate, line, NULL) AS line"
        )
    )
    texts = materialize(
        occurrences.where("line IS NOT NULL").select("node", "line").distinct()
    )

    clustered = with_root(
        occurrences.drop("line"), _find_connected_components(members, texts, matching)
    )
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, line_no)"
    first_occurrences = measure(
        clustered.groupBy("root").agg(expr(f"min({sort_key}) AS keeper"))
    )
    duplicates = lookup_join(
        clustered, broadcast_if_small(first_occurrences), ["root"]
    ).where(f"{sort_key} != keeper")
    return duplicates.groupBy(*_DOCUMENT_KEY).agg(
        expr("sort_array(collect_set(line_no)) AS removed")
    )


def _signatures(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Compute the digests, occurrence count (`copies`) and band hashes (`buckets`) of each distinct line.

    Each shingle is hashed once onto a ring of 64 sectors, and each MinHash function scans the ring from a
    different start sector. A row of shingles is reduced to the smallest hash in each occupied sector, so a
    function can look up its minimum by counting the occupied sectors before its own. Everything runs in
    generated code with partial aggregation before the shuffle, and no text is shuffled.
    """
    width = 4 * matching.shingle
    offsets = range(SHINGLES_PER_ROW)
    ring_size = SECTORS << SECTOR_BITS
    hashes = (
        f"hash(substr(coded, least(start + {4 * i}, last), {width})) & {ring_size - 1}"
        for i in offsets
    )
    # `again` is the first hash plus the ring size, which handles wraparound. It also pads the slots of dropped hashes.
    sector_minima = (
        f"IF((h{i - 1} ^ h{i}) < {1 << SECTOR_BITS}, again, h{i})" for i in offsets[1:]
    )
    occupied_mask = " | ".join(
        f"shiftleft(1L, shiftright(h{i}, {SECTOR_BITS}))" for i in offsets
    )
    minhashes = [
        f"min(get(firsts, bit_count(occupied & {2**sector - 1}L)))"
        for sector in range(SECTORS)
    ]
    buckets = [
        f"xxhash64({band[0]}, {', '.join(minhashes[sector] for sector in band)})"
        for band in _get_band_sectors(matching)
    ]

    rows = with_columns_evaluated_once(lines, coded=_encode_fixed_width_sql("line"))
    rows = rows.selectExpr(
        "digest", "digest2", "coded", f"{_last_start_sql(width)} AS last"
    )
    rows = rows.selectExpr(
        "*", f"explode(sequence(1, last, {4 * SHINGLES_PER_ROW})) AS start"
    )
    rows = with_columns_evaluated_once(
        rows, hashes=f"sort_array(array({', '.join(hashes)}))"
    ).drop("coded", "last")
    rows = with_columns_evaluated_once(
        rows, **{f"h{i}": f"coalesce(get(hashes, {i}), 0)" for i in offsets}
    )
    rows = rows.selectExpr("*", f"h0 + {ring_size} AS again")
    rows = with_columns_evaluated_once(
        rows,
        firsts=f"sort_array(array(h0, {', '.join(sector_minima)}, again))",
        occupied=occupied_mask,
    )
    return rows.groupBy("digest", "digest2").agg(
        expr("count_if(start = 1) AS copies"),
        expr(f"array({', '.join(buckets)}) AS buckets"),
    )


def _get_band_sectors(matching: LineMatching) -> list[tuple[int, ...]]:
    """Return the start sectors for each band. The stride is odd, so no sector repeats."""
    sectors = (i * SECTOR_STEP % SECTORS for i in range(matching.bands * matching.rows))
    return list(batched(sectors, matching.rows))


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return one row per line in each non-singleton bucket, with the bucket's `size` and `pivot` line."""
    banded = signatures.selectExpr("*", "posexplode(buckets) AS (band, _key)")
    shared_buckets = measure(
        banded.groupBy("_key")
        .agg(expr("count(*) AS size"), expr("max_by(node, copies) AS pivot"))
        .where("size > 1")
    )
    members = probe_join(shared_buckets.rows, banded, shared_buckets.bytes, stored=True)
    earlier_buckets = "IF(size > 2, slice(buckets, 1, band), NULL) AS earlier_buckets"
    return members.selectExpr(
        "_key AS bucket", "size", "pivot", "node", "digest", "digest2", earlier_buckets
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, matching: LineMatching
) -> MaterializedTable:
    """Return the component root of every line that matches another line in one of its buckets."""
    roots = find_roots(
        _verify_pairs(
            members.where("node != pivot").select("node", "pivot"), texts, matching
        )
    )
    remaining = members.where("size > 2 AND node != pivot").select(
        "bucket", "node", "earlier_buckets"
    )
    unresolved = measure(find_unresolved_members(remaining, roots))
    if not unresolved.count:
        return roots
    rebucketed = _split_oversized_buckets(unresolved.rows, roots, texts, matching)
    remaining = materialize(
        rebucketed.join(
            _build_shingle_bitmaps(texts.join(rebucketed, "node", "semi"), matching),
            "node",
        )
    )
    return merge_roots(
        roots,
        _verify_pairs(_generate_candidate_pairs(remaining, matching), texts, matching),
    )


def _split_oversized_buckets(
    members: DataFrame,
    roots: MaterializedTable,
    texts: DataFrame,
    matching: LineMatching,
) -> DataFrame:
    """Return the unresolved `members` with oversized buckets replaced by prefix-filter buckets.

    A bucket is oversized if comparing its pairs would cost more than sorting its shingles, so the work scales
    with the text size in both cases. A pair is only compared if at least one member is `leading`. `skipped`
    counts the line's shingles that are rarer than the bucket's shingle.
    """
    unsplit = members.selectExpr("*", "0 AS skipped", "true AS leading")
    outsider_counts = (
        members.where("outsider")
        .groupBy("bucket")
        .agg(expr("count(*) AS n"), expr("min(node) AS node"))
    )
    large_buckets = outsider_counts.where(
        f"n > {PAIRS_PER_SHINGLE * matching.shingle}"
    ).join(texts, "node")
    oversized = measure(
        large_buckets.where(f"n > {PAIRS_PER_SHINGLE} * length(line)").select("bucket")
    )
    if not oversized.count:
        return unsplit

    def get_bucket_nodes(buckets: MaterializedTable) -> DataFrame:
        return (
            lookup_join(members, broadcast_if_small(buckets), ["bucket"], "semi")
            .select("node")
            .distinct()
        )

    # Prefix filtering finds all matches among its input lines, so also apply it to buckets made up mostly of those lines.
    flagged = lookup_join(
        members,
        get_bucket_nodes(oversized).withColumn("is_crowded", lit(True)),
        ["node"],
    )
    flagged_ratios = flagged.groupBy("bucket").agg(
        expr("count(is_crowded) / count(*) AS share")
    )
    oversized = measure(flagged_ratios.where("share > 0.5").select("bucket"))
    lines = texts.join(get_bucket_nodes(oversized), "node")
    prefix_members = find_unresolved_members(
        materialize(_build_prefix_buckets(lines, matching)), roots
    ).withColumn("earlier_buckets", array())
    return materialize(
        lookup_join(
            unsplit, broadcast_if_small(oversized), ["bucket"], "anti"
        ).unionByName(prefix_members)
    )


def _build_prefix_buckets(texts: DataFrame, matching: LineMatching) -> DataFrame:
    """Bucket each line by its rarest shingles (prefix filtering; Xiao et al., "Efficient similarity joins", 2008).

    With shingles sorted by ascending frequency, two matching lines must share one within a prefix of each,
    and the shorter line needs an even shorter prefix. Template shingles sort last, so they do not generate
    false-positive candidates.
    """
    threshold = matching.threshold
    shingles = _distinct_shingles(texts, matching).withColumnRenamed(
        "shingle", "bucket"
    )
    frequencies = shingles.groupBy("bucket").agg(
        expr("count(*) AS n"), expr("min(size) AS least")
    )
    shared_shingles = measure(frequencies.where("n > 1"))
    # Shingles unique to one line sort first and are dropped by the join, so rank from the end.
    reverse_rank = (
        "row_number() OVER (PARTITION BY node ORDER BY n DESC, bucket) AS remaining"
    )
    ranked = lookup_join(
        shingles, broadcast_if_small(shared_shingles), ["bucket"], "inner"
    ).selectExpr("*", reverse_rank)
    min_overlap = f"greatest({threshold}D * size, {threshold / (1 + threshold)}D * (size + least))"
    is_leading = (
        f"remaining + 0.01 >= {2 * threshold / (1 + threshold)}D * size AS leading"
    )
    prefixes = ranked.where(f"remaining + 0.01 >= {min_overlap}")
    return prefixes.selectExpr(
        "bucket", "node", "size - remaining AS skipped", is_leading
    )


def _generate_candidate_pairs(members: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the cross-component pairs in each bucket that pass the positional and bitmap filters."""
    left = members.where("outsider").withColumn("seeks_any", col("leading"))
    exploded_join_key = (
        "explode(IF(other_leading, array(true, false), array(true))) AS seeks_any"
    )
    right = with_other_prefix(members).selectExpr("*", exploded_join_key)
    pairs = spread_join(left, right, ["bucket", "seeks_any"], cell_rows=LINES_PER_CELL)
    # Compare each pair in one direction only, and only in the first band it shares.
    should_compare = f"{CROSS_COMPONENT_CONDITION} AND NOT arrays_overlap(earlier_buckets, other_earlier_buckets)"
    max_distance = f"(n_shingles + other_n_shingles) * {(1 - matching.threshold) / (1 + matching.threshold)}D + 0.01"
    hamming_distance = "aggregate(zip_with(bitmap, other_bitmap, (a, b) -> bit_count(a ^ b)), 0, (a, b) -> a + b)"
    is_candidate = f"CASE WHEN {should_compare} AND skipped + other_skipped <= {max_distance} THEN {hamming_distance} <= {max_distance} END"
    return pairs.where(is_candidate).select("node", "other_node")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the node `pairs` whose exact Jaccard similarity meets the threshold."""
    pairs = (
        pairs.toDF("a", "b")
        .selectExpr("least(a, b) AS node", "greatest(a, b) AS other_node")
        .distinct()
    )
    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["node"], "inner"),
        with_other_prefix(texts),
        ["other_node"],
        "inner",
    )
    # Repartition explicitly: Spark coalesces partitions by byte size, which greatly underestimates the cost of a pair.
    repartitioned = text_pairs.repartition(
        shuffle_tasks(pairs.sparkSession), "node", "other_node"
    )
    shingled = with_columns_evaluated_once(
        repartitioned,
        a=_shingles_sql("line", matching),
        b=_shingles_sql("other_line", matching),
    )
    is_similar = f"size(array_intersect(a, b)) >= size(array_union(a, b)) * {matching.threshold}BD"
    return shingled.where(is_similar).select("node", "other_node")


def _build_shingle_bitmaps(texts: DataFrame, matching: LineMatching) -> DataFrame:
    """Compute each line's `n_shingles` and an XOR `bitmap` in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance of two bitmaps is a lower bound on the differing shingles.
    """
    words = ", ".join(
        f"bit_or(IF(word = {word}, bits, 0L))" for word in range(BITMAP_WORDS)
    )
    return (
        _distinct_shingles(texts, matching)
        .groupBy(
            "node", expr(f"int(pmod(shiftright(shingle, 6), {BITMAP_WORDS})) AS word")
        )
        .agg(
            expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
            expr("count(*) AS n"),
        )
        .groupBy("node")
        .agg(expr("sum(n) AS n_shingles"), expr(f"array({words}) AS bitmap"))
    )


def _distinct_shingles(texts: DataFrame, matching: LineMatching) -> DataFrame:
    """Return one row per `node` and distinct `shingle`, with the `size` of the line's shingle set."""
    repartitioned = texts.repartition(shuffle_tasks(texts.sparkSession), "node")
    shingled = with_columns_evaluated_once(
        with_columns_evaluated_once(
            repartitioned, repeating=_shingles_sql("line", matching)
        ),
        shingles="array_distinct(repeating)",
    )
    return with_columns_evaluated_once(shingled, size="size(shingles)").selectExpr(
        "node", "size", "explode(shingles) AS shingle"
    )


def _shingles_sql(line: str, matching: LineMatching) -> str:
    """Build SQL for the 64-bit hashes of a line's shingles.

    Deduplication is left to a later step, because a set operation wrapping this lambda would be interpreted, not compiled.
    """
    width = 4 * matching.shingle
    hashes = f"transform(sequence(1, {_last_start_sql(width)}, 4), start -> xxhash64(substr(coded, start, {width})))"
    return let_binding_sql("coded", _encode_fixed_width_sql(line), hashes)


def _encode_fixed_width_sql(line: str) -> str:
    """Build SQL that encodes a line as UTF-32, so shingles can be sliced by byte offset."""
    return f"encode(make_valid_utf8({line}), 'UTF-32')"


def _last_start_sql(width: int) -> str:
    return f"greatest(length(coded) - {width - 1}, 1)"
