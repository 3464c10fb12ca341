import numpy as np
import pyarrow as pa

from crossweave.llm import (
    ProjectionSearch,
    deduplicate_embeddings,
    embedding_dedup,
    jobs,
)
from crossweave.llm.kernels.projections import KEY_BITS
from tests.compare import assert_rows_equal
from tests.llm.plain import components, table

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_clusters, cluster_size, noise):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(num_clusters, 32)), cluster_size, axis=0)
    return rng.permutation(vectors + noise * rng.normal(size=vectors.shape))


def test_links_and_components_match_brute_force(spark, layout):
    vectors = np.vstack(
        [make_clustered_vectors(400, 3, 0.3), make_clustered_vectors(1, 20, 0.1) * -1]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    search = ProjectionSearch(window=32, block=100, wave=9)
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    rows = deduplicate_embeddings(embeddings_df, search).orderBy("vec_id").collect()
    actual_links = np.array([row.n_links for row in rows])
    expected_links = is_similar.sum(axis=1) - 1
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.99 * expected_links.sum() > 1000
    groups = components(range(len(rows)), lambda a, b: is_similar[a, b])
    assert all(
        row.component_id in groups[row.vec_id]
        and row.kept == (row.vec_id == row.component_id)
        for row in rows
    )
    assert (
        np.mean([row.component_id == min(groups[row.vec_id]) for row in rows]) >= 0.99
    )


def test_window_crosses_block_boundaries_and_limits_comparisons(spark, monkeypatch):
    def fake_sort_keys(batches, passes, seed):
        for batch in batches:
            indices = np.rint(batch["vector"].flatten().to_numpy()[1::2]).astype(
                np.int64
            )
            constants = {
                "pass": np.zeros(len(indices), np.int32),
                "dimension": np.full(len(indices), 2, np.int32),
            }
            keys = indices << KEY_BITS - 9
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "digest": batch["digest"],
                    **constants,
                    "key": keys,
                }
            )

    # Put each vector in its own run so that candidate pairs come only from the sliding window.
    monkeypatch.setattr(embedding_dedup, "sort_keys", fake_sort_keys)
    monkeypatch.setattr(ProjectionSearch, "passes", lambda self, vectors: 1)
    embeddings_df = spark.createDataFrame(
        [(n, [10_000.0, float(n)]) for n in range(300)], SCHEMA
    )
    rows = deduplicate_embeddings(
        embeddings_df, ProjectionSearch(window=5, block=16, least_recall=0)
    ).collect()
    assert sum(row.n_links for row in rows) == 2 * sum(300 - gap for gap in range(1, 6))
    assert {row.component_id for row in rows} == {0}


def test_dense_run_longer_than_window_counts_every_pair_once(spark):
    # Positive multiples of a vector are distinct but collide on every hash.
    embeddings_df = spark.createDataFrame(
        [(n, [n % 300 + 1.0, 0.0]) for n in range(320)], SCHEMA
    )
    result_df = deduplicate_embeddings(
        embeddings_df, ProjectionSearch(window=5, block=64, wave=6)
    )
    assert_rows_equal(
        result_df.drop("embedding"), [(n, 319, 0, n == 0) for n in range(320)]
    )


def test_dense_cluster_retains_links_and_boundary_vectors(spark):
    rng = np.random.default_rng(3)
    centroid = np.eye(64)[0]
    orthogonal = rng.normal(size=(500, 64)) * (1 - centroid)
    boundary = 0.885 * centroid + np.sqrt(1 - 0.885**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = np.vstack([centroid + 0.012 * rng.normal(size=(5000, 64)), boundary])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    embeddings_df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    rows = deduplicate_embeddings(embeddings_df).orderBy("vec_id").collect()
    actual_links = np.array([row.n_links for row in rows])
    in_cluster = [
        row.component_id == 0 for row in rows[5000:] if expected_links[row.vec_id]
    ]
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.99 * expected_links.sum()
    assert len(in_cluster) > 100 and np.mean(in_cluster) >= 0.99


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each unit vector in `vectors`."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def test_comparisons_grow_subquadratically_for_correlated_vectors(spark, monkeypatch):
    """Pairwise cosine similarity is about 0.5, except for 300 planted pairs just above the threshold."""
    rng = np.random.default_rng(9)
    pair_counts = []
    pair_fractions = []
    original_places = embedding_dedup._places

    def places_spy(*args):
        places_df = original_places(*args)
        pair_counts.append(
            places_df.selectExpr("inline(new_places)")
            .selectExpr("sum(reach - rank)")
            .first()[0]
        )
        return places_df

    monkeypatch.setattr(embedding_dedup, "_places", places_spy)
    for count in (2000, 8000):
        correlated = random_vectors_at_cosine(
            rng, np.tile(np.eye(64)[0], (count - 300, 1)), np.sqrt(0.5)
        )
        vectors = np.vstack(
            [random_vectors_at_cosine(rng, correlated[:300], 0.905), correlated]
        ).astype(np.float32)
        embeddings_df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(count), "embedding": list(vectors)})
        )
        result_df = deduplicate_embeddings(
            embeddings_df, ProjectionSearch(window=16, wave=32)
        )
        assert result_df.where("vec_id < 300 AND n_links > 0").count() >= 0.97 * 300
        pair_fractions.append(sum(pair_counts) / (count * (count - 1) / 2))
        pair_counts.clear()
    assert pair_fractions[1] < 0.7 * pair_fractions[0] and pair_fractions[1] < 0.4


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, vectors = zip(
        *sorted(
            (row["vec_id"], row["embedding"]) for row in table(data_dir, "embeddings")
        )
    )
    is_similar = (
        l2_normalize(np.array(vectors)) @ l2_normalize(np.array(vectors)).T >= 0.9
    )
    groups = components(range(len(ids)), lambda a, b: is_similar[a, b])
    expected = [
        (ids[n], is_similar[n].sum() - 1, ids[min(groups[n])], n == min(groups[n]))
        for n in range(len(ids))
    ]
    assert_rows_equal(jobs.group_similar_embeddings(spark, data_dir), expected)


def test_invalid_vectors_stay_unlinked_and_duplicates_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0]), (None, [0.0, 1.0])]
    expected = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), 22, 23, None]]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(
        deduplicate_embeddings(spark.createDataFrame(rows, SCHEMA)).drop("embedding"),
        expected,
    )


def test_pass_count_grows_slowly_with_table_size():
    assert [ProjectionSearch().passes(n) for n in (10, 10**4)] == [1, 12]
    assert (
        12 < ProjectionSearch().passes(10**6) < ProjectionSearch().passes(10**9) < 200
    )
