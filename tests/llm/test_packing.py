import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crossweave.llm import Packing, assemble_sequences, jobs, pack_documents
from crossweave.llm.kernels.bin_slack import solve_subset_sum
from crossweave.llm.kernels.tokens import TextEncoder, load_tokenizer_definition
from tests.llm.plain import EDGE_CASE_TEXTS, create_documents_df, random_text, table

FRAGMENTS = [*"  \n\ta'7.é😀\xa0 \x85\x1c<", "the", "'s", "<|endoftext|>"]


@cache
def both_encoders(name="byte_bpe_50k.json"):
    definition = load_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    return TextEncoder(definition), Tokenizer.from_str(definition)


def encode_text(text):
    return [*both_encoders()[1].encode(text or "", add_special_tokens=False).ids, 0]


def sequence_sizes(chunks):
    """Return the token count of each sequence, asserting that its chunks are contiguous and non-empty."""
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id] and chunk.length > 0
        sizes[chunk.sequence_id] += chunk.length
    return list(sizes.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_encoding_distinct_words_matches_full_text_tokenization(name, texts):
    encoder, reference_tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 70),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    selected = solve_subset_sum(length_counts.items(), capacity)
    sums = (
        sum(map(int.__mul__, length_counts, counts))
        for counts in product(*(range(n + 1) for n in length_counts.values()))
    )
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in sums if total <= capacity
    )
    assert all(count <= length_counts[length] for length, count in selected.items())


@pytest.mark.parametrize("max_slack", [2, 64])
def test_packed_chunks_reconstruct_every_document(spark, max_slack):
    rng = random.Random(10)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(500)),
    ]
    rows = list(enumerate(texts))
    rows += [(None, "no id"), rows[20], rows[20]]
    packed_df = pack_documents(
        create_documents_df(spark, rows).repartition(2),
        Packing(64, max_slack=max_slack, pool_windows=50),
    )
    chunks = packed_df.collect()
    actual = [
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ]
    expected = [
        (doc_id, len(ids), n, i)
        for doc_id, ids in ((d, encode_text(t)) for d, t in rows)
        for n, i in enumerate(ids)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    sizes = sequence_sizes(chunks)
    assert max(sizes) == 64 and sum(size < 64 - max_slack for size in sizes) <= 2
    assert max_slack < 64 or all(chunk.start % 64 == 0 for chunk in chunks)
    for row in assemble_sequences(packed_df, 64, pad_id=9).collect():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [9] * (64 - row.n_tokens)
        )


def test_sharded_packing_is_independent_of_partitioning_and_unsharded_packing_avoids_shuffle(
    spark,
):
    rng = random.Random(11)
    docs_df = create_documents_df(
        spark,
        (
            (n, random_text(rng, n % 50) if n % 3 else "a much copied text")
            for n in range(600)
        ),
    )
    partitioned_dfs = (
        docs_df.coalesce(1),
        docs_df.repartition(4, "text"),
        docs_df.repartition(211),
    )
    baseline, *others = (
        sorted(pack_documents(df, Packing(64, shard_bytes=20_000)).collect())
        for df in partitioned_dfs
    )
    assert (
        others == [baseline, baseline]
        and len({chunk.sequence_id >> 33 for chunk in baseline}) == 4
    )
    unsharded_df = pack_documents(docs_df, Packing(64, shard_bytes=None))
    assert sum(sequence_sizes(unsharded_df.collect())) == sum(sequence_sizes(baseline))
    assert (
        "Exchange" not in unsharded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_job_packs_all_tokens_with_minimal_padding(spark, larger_dir):
    token_ids = {
        row["doc_id"]: encode_text(row["text"])
        for row in table(larger_dir, "documents")
    }
    chunks = jobs.pack_corpus(spark, larger_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    sizes = sequence_sizes(chunks)
    assert (
        sum(sizes) == sum(map(len, token_ids.values())) > 0.995 * 1024 * len(sizes)
        and max(sizes) == 1024
    )
