import random
from collections import Counter, defaultdict

import pytest

from crossweave.llm import MixPlan, jobs, mix_sources
from crossweave.llm.mixing import apportion, word_span_sql
from tests.compare import assert_rows_equal, collect_rows
from tests.conftest import CLUSTER_LIKE_CONF
from tests.llm.plain import table, words


def targets(sizes, weights):
    capped = set()
    while True:
        remaining_tokens = sum(sizes.values()) - sum(3 * sizes[name] for name in capped)
        uncapped_weight = sum(weights[name] for name in sizes if name not in capped)
        allocations = {
            name: (
                3 * sizes[name]
                if name in capped
                else remaining_tokens * weights[name] / uncapped_weight
            )
            for name in sizes
        }
        if not (
            over_cap := {name for name in sizes if allocations[name] > 3 * sizes[name]}
        ):
            return allocations
        capped |= over_cap


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    source_targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 2400.0,
        "d": 800.0,
        "e": 3.0,
        "f": 0.0,
        None: 800.0,
    }
    allocated, quotas = Counter(), Counter()
    for block in range(230):
        source = max(
            source_targets,
            key=lambda name: source_targets[name] / (2 * allocated[name] + 1),
        )
        allocated[source] += 1
        quotas[block // 17, source] += 1
    result_df = apportion(
        spark.createDataFrame(source_targets.items(), "source string, target double"),
        230,
        17,
    )
    assert_rows_equal(
        result_df.select("shard", "source", "quota"),
        [(*key, quota) for key, quota in quotas.items()],
    )


def test_spans_meet_targets_and_fill_shards_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(9)
    sources = rng.choices(
        ["hot", "b", "c", "rare", None, "unweighted"], [60, 15, 15, 1, 8, 2], k=600
    )
    rows = [
        (n, source, rng.choice([0, 3, 40, 90, 700])) for n, source in enumerate(sources)
    ]
    rows += [rows[0], rows[0], (None, "b", None), (700, "empty", 0), (701, "c", 9000)]
    weights = {"hot": 1, "b": 2, "c": 3, "rare": 3, None: 2, "empty": 1}
    plan = MixPlan(block_tokens=16, shard_blocks=300)
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights_df = spark.createDataFrame(weights.items(), "source string, weight long")
    mixed_df = mix_sources(docs_df, weights_df, plan)
    spans = mixed_df.collect()

    sizes = Counter()
    sampled_tokens = Counter()
    shard_sizes = Counter()
    token_usage = defaultdict(Counter)
    for _, source, size in rows:
        sizes[source] += size or 0
    expected_targets = targets(sizes, weights | {"unweighted": 0})
    for span in spans:
        assert span.source_size == sizes[span.source] and span.target == pytest.approx(
            expected_targets[span.source]
        )
        assert (span.shard is None) == (span.length == 0) and (
            not span.length or span.start + span.length <= span.size
        )
        sampled_tokens[span.source] += span.length
        shard_sizes[span.shard] += span.length
        token_usage[span.source].update(
            (span.place, span.start + offset) for offset in range(span.length)
        )
    assert len({(span.source, span.place) for span in spans}) == len(rows)
    assert expected_targets["rare"] == 3 * sizes["rare"] and all(
        abs(sampled_tokens[name] - expected_targets[name]) <= 16 for name in sizes
    )
    assert all(
        4800 - 16 * 2 <= shard_sizes[shard] <= 4800
        for shard in range(sum(sizes.values()) // 4800)
    )
    for source, counts in token_usage.items():
        min_count = min(counts.values()) if len(counts) == sizes[source] > 0 else 0
        assert max(counts.values(), default=0) <= min(3, min_count + 1)

    expected = collect_rows(mixed_df)
    for name, value in CLUSTER_LIKE_CONF.items():
        configure(name, value)
    configure("spark.sql.shuffle.partitions", 17)
    assert_rows_equal(mix_sources(docs_df.repartition(3), weights_df, plan), expected)


def test_word_span_preserves_inner_whitespace(spark):
    texts_df = spark.createDataFrame([(" a  b\nc\t\x0bd ",)], "text string")
    assert texts_df.selectExpr(word_span_sql("text", "1", "2")).first()[0] == "b\nc"


def test_job_assigns_source_weights_round_robin(spark, larger_dir):
    docs = {
        row["doc_id"]: (row["source"], len(words(row["text"])))
        for row in table(larger_dir, "documents")
    }
    sizes, sampled_tokens = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    expected_targets = targets(
        sizes, {name: 1 + n % 3 for n, name in enumerate(sorted(sizes))}
    )
    rows = jobs.plan_mix(spark, larger_dir).collect()
    assert (
        len(rows) == len(docs)
        and {row.doc_id: (row.source, row.size) for row in rows} == docs
    )
    for row in rows:
        assert (
            row.target == pytest.approx(expected_targets[row.source])
            and 0 <= row.taken <= 3 * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[name] - expected_targets[name]) <= MixPlan.block_tokens
        for name in sizes
    )
