"""Spectra built one vector at a time, and whitened vectors, against numpy's own decomposition."""

import numpy as np

from reelstack.llm.whitening import Spectrum, fit_whitening, rank_one_update, whiten, whitened_embeddings


def scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


def test_updates_give_the_exact_spectrum():
    rng = np.random.default_rng(5)
    spread = rng.integers(-300, 300, (400, 12)) // [1, 1, 2, 3, 5, 9, 20, 50, 99, 150, 400, 1]
    flat = np.repeat(rng.integers(-9, 9, (30, 3)), 4, axis=1)
    for x in (spread, flat, spread[:1], np.vstack([spread[:5]] * 3), np.zeros((4, 12), dtype=int)):
        found, parts = Spectrum(12), [Spectrum(12), Spectrum(12)]
        for i, row in enumerate(x):
            found.add(row)
            parts[i % 2].add(row)
        if parts[1].n:
            parts[0].join(parts[1].n, parts[1].total, parts[1].values, parts[1].vectors)
        for s in (found, parts[0]):
            assert s.n == len(x) and (s.total == x.sum(axis=0)).all()
            assert np.allclose(s.vectors.T @ s.vectors, np.eye(12), atol=1e-9)
            assert np.allclose(s.vectors * s.values @ s.vectors.T, scatter(x), atol=1e-6 * (1 + scatter(x).max()))


def test_vectors_along_eigenvectors_and_equal_eigenvalues():
    values, vectors = rank_one_update(np.array([1.0, 1, 2]), np.eye(3), np.array([0.0, 0, 2]), 1.0)
    assert np.allclose(values, [1, 1, 6]) and np.allclose(np.abs(vectors), np.eye(3))
    values, _ = rank_one_update(np.array([1.0, 1, 1]), np.eye(3), np.array([1.0, 1, 1]), 2.0)
    assert np.allclose(values, [1, 1, 7])


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(base)] + [(900 + i, base[i].tolist(), None) for i in range(5)]
    odd = [(1000, None, ""), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (1002, [float("nan")] * 6, ""), (1003, [float("inf")] * 6, ""),
           (1004, [], ""), (1005, [1.0, 2.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, values string")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    x = np.floor(256 * base.astype(np.float32).astype(float)).astype(int)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ vectors / np.sqrt(values)
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 4 * len(rows) and {r["n"] for r in found} == {300}
    got = np.full((len(rows), 4), np.nan)
    at = {r[0]: i for i, r in enumerate(rows)}
    for r in found:
        got[at[r["vec_id"]], r["component"] - 1] = r["whitened"]
        assert abs(r["explained"] - values[r["component"] - 1] / np.trace(np.cov(x.T, bias=True))) < 1e-9
        if r["vec_id"] < 300:
            assert r["deviation"] == ((300 * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()
    signs = np.sign((got[:300] * expected).sum(axis=0))
    assert np.abs(got[:300] * signs - expected).max() < 1e-9 and (got[300:] == got[:5]).all()
    assert found[0]["identity_error"] < 1e-9
    kept = whiten(table, fit_whitening(table), into="values").collect()
    assert len(kept) == len(rows + odd) and all((r["values"] is None) == (r["vec_id"] >= 1000) for r in kept)


def test_tables_without_spread(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 4 and {(r["n"], r["deviation"], r["whitened"], r["identity_error"]) for r in found} == {(1, 0, None, None)}
    big = spark.createDataFrame([(1, [1e12, 0.0]), (2, [-1e12, 1.0])], schema)
    assert {r["whitened"]["deviation"] for r in whiten(big, fit_whitening(big)).collect()} == {None}
