import numpy as np
import pytest

from crossweave.llm import Whitening, jobs, whiten_embeddings
from tests.compare import assert_rows_equal

DOUBLES, LONGS = (
    f"vec_id long, embedding array<{element_type}>"
    for element_type in ("double", "bigint")
)


def reference_whitening(vectors, training_vectors):
    """Return the PCA-whitened vectors and component variances. The sign of each component is arbitrary."""
    variances, eigenvectors = np.linalg.eigh(np.cov(training_vectors.T, bias=True))
    return (
        (vectors - training_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, ::-1], variances[::-1]


def assert_equal_up_to_signs(actual, expected):
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-7
    )


@pytest.mark.parametrize("weight", ["count", "one"])
def test_duplicates_are_weighted_by_frequency_or_counted_once(spark, layout, weight):
    rng = np.random.default_rng(1)
    distinct = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 50
    vectors = rng.permutation(
        np.vstack([distinct, distinct[:20], np.repeat(distinct[:1], 110, axis=0)])
    )
    model = whiten_embeddings(
        spark.createDataFrame(enumerate(vectors.tolist()), DOUBLES),
        Whitening(4, weight),
    )
    expected, variances = reference_whitening(
        vectors, vectors if weight == "count" else distinct
    )
    assert_equal_up_to_signs(
        np.array([row.whitened for row in model.rows.orderBy("vec_id").collect()]),
        expected[:, :4],
    )
    assert (
        model.explained == pytest.approx(variances[:4] / variances.sum())
        and model.identity_error < 1e-10
    )
    assert model.moments.weight == (330 if weight == "count" else 200)


def test_preserves_precision_of_large_integers(spark):
    unshifted = np.random.default_rng(2).integers(-300, 300, (150, 10))
    audit_df = jobs.audit_whitening(
        spark.createDataFrame(enumerate((unshifted + 10**15).tolist()), LONGS)
    )
    actual = audit_df.orderBy("vec_id", "component").collect()
    assert [(row.vec_id, row.component, row.n) for row in actual] == [
        (n, k + 1, 150) for n, k in np.ndindex(150, 8)
    ]
    assert [row.deviation for row in actual[::8]] == np.square(
        150 * unshifted - unshifted.sum(axis=0)
    ).sum(axis=1).tolist()
    expected, _ = reference_whitening(unshifted, unshifted)
    assert_equal_up_to_signs(
        np.reshape([row.whitened for row in actual], (150, 8)), expected[:, :8]
    )


def test_deviation_is_null_on_bigint_overflow(spark):
    rows = [(0, [2**62]), (1, [2**62]), (2, [0]), (3, [-(2**62)]), (4, [-(2**62)])]
    result_df = whiten_embeddings(spark.createDataFrame(rows, LONGS)).rows
    assert_rows_equal(
        result_df.select("vec_id", "deviation"),
        [(n, 0 if n == 2 else None) for n in range(5)],
    )


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, 7.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 7.0, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 7.0]),
        (8, [1.0, 7.0]),
        (9, [3.0, 7.0]),
        (9, [3.0, 7.0]),
    ]
    vectors_df = spark.createDataFrame(rows, DOUBLES).selectExpr(
        "*", "'mine' AS weight", "'replaced' AS whitened"
    )
    expected = [(n, "mine", None, None) for n in range(len(invalid_vectors))]
    expected += [
        (n, "mine", [value], 16.0)
        for n, value in ((None, -1.0), (8, -1.0), (9, 1.0), (9, 1.0))
    ]
    assert_rows_equal(whiten_embeddings(vectors_df).rows.drop("embedding"), expected)


def test_equal_variances_yield_uncorrelated_components(spark):
    unit_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    model = whiten_embeddings(spark.createDataFrame(enumerate(unit_vectors), DOUBLES))
    assert model.variances == pytest.approx([0.5, 0.5]) and model.identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_has_no_components(spark, rows):
    vectors_df = spark.createDataFrame(rows, DOUBLES)
    assert [row.whitened for row in whiten_embeddings(vectors_df).rows.collect()] == [
        vector and [] for _, vector in rows
    ]
    assert not jobs.audit_whitening(vectors_df).collect()


def test_fitted_model_whitens_new_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(120, 3)) @ rng.normal(size=(3, 3)) + 50
    model = whiten_embeddings(
        spark.createDataFrame(enumerate(vectors[:100].tolist()), DOUBLES), Whitening(2)
    )
    invalid_vectors = [None, [], [1.0, 2.0], [1.0, None, 3.0], [1.0, float("nan"), 3.0]]
    input_df = spark.createDataFrame(
        enumerate([*vectors.tolist(), *invalid_vectors]), DOUBLES
    ).selectExpr("*", "0 AS whitened")
    actual = [row.whitened for row in sorted(model.apply(input_df).collect())]
    assert_equal_up_to_signs(
        np.array(actual[:120]), reference_whitening(vectors, vectors[:100])[0][:, :2]
    )
    assert np.array(actual[:100]) == pytest.approx(
        np.array([row.whitened for row in sorted(model.rows.collect())])
    )
    assert actual[120:] == [None] * len(invalid_vectors)
    assert_rows_equal(
        model.apply(input_df.where("vec_id >= 120")).select("whitened"),
        [[None]] * len(invalid_vectors),
    )


def test_rejects_vectors_over_max_dimension(spark):
    with pytest.raises(ValueError, match="max_dimension"):
        whiten_embeddings(
            spark.createDataFrame([(1, [1.0, 2.0, 3.0])], DOUBLES),
            Whitening(max_dimension=2),
        )
