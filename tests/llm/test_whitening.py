import numpy as np
import pyarrow.parquet as pq
import pytest

from natalens.llm import queries, whitening
from tests.llm.corpora import with_clashing_columns
from tests.support import make_df, collect_sorted_rows


def embeddings(spark, vectors, ids=None):
    rows = zip(ids or range(len(vectors)), vectors)
    df = with_clashing_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows).repartition(3)
    )
    return df.selectExpr(
        "*", "1 AS vector", "2 AS entry", "3 AS whitened", "4 AS coordinates"
    )


@pytest.mark.parametrize(("width", "rank"), [(1, 1), (2, 2), (9, 9), (64, 64), (30, 7)])
def test_orthogonalized_cholesky_factor_yields_eigenvalues_and_eigenvectors(
    width, rank
):
    basis = np.random.default_rng(width).normal(size=(width, rank)) + 3 * np.eye(
        width, rank
    )
    scatter = basis @ basis.T

    factor = whitening.pivoted_cholesky(scatter)
    rotated = whitening.orthogonalize_columns(factor)

    assert np.count_nonzero(factor, axis=0).tolist() == list(
        range(width, width - rank, -1)
    )
    assert (np.diff(np.abs(factor).max(axis=0)) <= 0).all()
    eigenvalues = (rotated**2).sum(axis=0)
    assert np.sort(eigenvalues) == pytest.approx(
        np.linalg.eigvalsh(scatter)[-rank:], rel=1e-9
    )
    assert scatter @ rotated == pytest.approx(rotated * eigenvalues, abs=1e-9)


def test_whitens_all_dimensions_with_mixed_scales_and_large_offsets(spark):
    rng = np.random.default_rng(0)
    scales = 10.0 ** np.array([-9, 0, 6, -4, 3])
    df = embeddings(
        spark,
        ((rng.normal(size=(500, 5)) @ rng.normal(size=(5, 5)) + 1e6) * scales).tolist(),
    )
    model = whitening.fit(df)
    assert len(model.eigenvalues) == 5
    assert whitening.identity_error(df, model) < 1e-8


def test_drops_zero_variance_components_and_handles_repeated_eigenvalues(spark):
    df = embeddings(
        spark, [[x, y, 0.1, x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] * 3
    )
    model = whitening.fit(df)
    assert (model.n, model.eigenvalues.tolist()) == (12, pytest.approx([2, 2]))
    assert whitening.identity_error(df, model) < 1e-12
    assert whitening.identity_error(df.where("embedding[0] > 0"), model) > 0.4


def test_whitened_sample_embeddings_match_numpy_eigendecomposition(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = np.floor(256 * np.array(table["embedding"].to_pylist())).astype(int)
    distinct = np.unique(quantized, axis=0)
    covariance = np.cov(distinct.T, bias=True)
    eigenvalues, eigenvectors = (
        part[..., :-5:-1] for part in np.linalg.eigh(covariance)
    )
    expected = (quantized - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)

    result = (
        queries.whitened_embeddings(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["vec_id", "component"])
    )

    whitened = result.whitened.to_numpy().reshape(-1, 4)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert (
        result.deviation[::4].tolist()
        == ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(1).tolist()
    )
    assert result.explained[:4].tolist() == pytest.approx(
        eigenvalues / covariance.trace(), rel=1e-12
    )
    assert set(result.n) == {len(distinct)}
    assert 0 < result.identity_error.max() == result.identity_error.min() < 1e-12


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0] * 50_000,
    ]
    valid_vectors = [[0.0, 0.5], [0.001, 0.5], [1.0, 0.5], [1.0, 0.5]]
    df = embeddings(
        spark, valid_vectors + invalid_vectors, [1, None, 2, 2, *range(3, 9)]
    )

    audit_df = queries.whitening_audit(df)
    null_flags_df = df.select("vec_id", whitening.fit(df).whiten("embedding").isNull())

    low = (1, 2, 256**2, -1.0, 1.0, 0.0)
    high = (1, 2, 256**2, 1.0, 1.0, 0.0)
    assert collect_sorted_rows(audit_df) == [
        pytest.approx(row) for row in [(1, *low), (2, *high), (2, *high), (None, *low)]
    ]
    assert [
        vec_id for vec_id, is_null in collect_sorted_rows(null_flags_df) if is_null
    ] == list(range(3, 9))


@pytest.mark.parametrize("count", [0, 1, 40])
def test_loaded_model_matches_fitted_model_on_unseen_vectors(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    fitted = whitening.fit(
        embeddings(spark, rng.normal(size=(count, 5)).tolist()), n_components=3
    )
    unseen_df = embeddings(spark, [*rng.normal(size=(9, 5)).tolist(), None, [1.0]])

    fitted.save(spark, str(tmp_path))
    loaded = whitening.Whitening.load(spark, str(tmp_path))

    assert all(
        np.array_equal(value, getattr(loaded, name))
        for name, value in vars(fitted).items()
    )
    for expected, actual in unseen_df.select(
        fitted.whiten("embedding"), loaded.whiten("embedding")
    ).collect():
        assert actual == (expected and pytest.approx(expected, abs=1e-12))


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved whitening"):
        whitening.Whitening.load(spark, str(tmp_path))


def test_deviation_is_null_on_int64_overflow(spark):
    audit_df = queries.whitening_audit(embeddings(spark, [[-1e12], [1e12]]))
    assert collect_sorted_rows(
        audit_df.selectExpr("deviation", "round(whitened, 9)")
    ) == [(None, -1.0), (None, 1.0)]


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.5]] * 2])
def test_zero_variance_input_yields_no_components(spark, vectors):
    assert (
        collect_sorted_rows(queries.whitening_audit(embeddings(spark, vectors))) == []
    )
