"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from chartframe.llm.whitening import fit, identity_error, orthogonal_columns, pivoted_cholesky, with_whitened

SCHEMA = "vec_id long, vector array<long>, row string, whitened string"


def table(spark, rows, kind="long"):
    return spark.createDataFrame([(i, r, "x", None) for i, r in enumerate(rows)], SCHEMA.replace("array<long>", f"array<{kind}>"))


def test_factor_and_rotations_give_eigenvalues():
    rng = np.random.default_rng(1)
    # spreads from 1 to 1e-12, and one direction without any
    directions = np.linalg.qr(rng.normal(size=(7, 7)))[0]
    matrix = directions @ np.diag([1, 1e-2, 1e-4, 1e-6, 1e-9, 1e-12, 0]) @ directions.T
    factor = pivoted_cholesky((matrix + matrix.T) / 2)
    assert np.allclose(factor @ factor.T, matrix, atol=1e-15)
    columns = orthogonal_columns(factor)
    products = columns.T @ columns
    assert np.allclose(columns @ columns.T, matrix, atol=1e-15)
    assert np.allclose(products, np.diag(np.diag(products)), atol=1e-15)
    assert np.allclose(sorted(np.diag(products))[::-1][:3], [1, 1e-2, 1e-4], rtol=1e-9)


def test_equals_plain_eigenvectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    rows = np.concatenate([rows, rows[:20]])  # repeated rows count each time
    vectors = table(spark, rows.tolist()).repartition(5)
    fitted = fit(vectors, 4)
    assert fitted.n == 320 and fitted.sums.tolist() == rows.sum(0).tolist()
    centred = rows - rows.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    assert np.allclose(fitted.values, values[::-1][:4]) and np.isclose(fitted.total, values.sum())
    assert np.allclose(np.abs(fitted.components @ directions[:, ::-1][:, :4]), np.eye(4), atol=1e-9)
    whitened = with_whitened(vectors, fitted)
    assert whitened.columns == ["vec_id", "vector", "row", "whitened"]
    got = np.array([r.whitened for r in whitened.orderBy("vec_id").collect()])
    assert np.allclose(got, centred @ fitted.components.T / np.sqrt(fitted.values))
    assert identity_error(whitened, 4) < 1e-12


def test_odd_tables(spark):
    assert fit(table(spark, []), 3) is None
    equal = fit(table(spark, [[1.5, 2.0]] * 4, "double"), 3)
    assert equal.n == 4 and len(equal.values) == 0
    assert with_whitened(table(spark, [[1.5, 2.0]], "double"), equal).first().whitened == []
    line = fit(table(spark, [[1, 1], [2, 2], [4, 4]]), 3)
    assert len(line.values) == 1 and np.allclose(np.abs(line.components), 0.5**0.5)
    with pytest.raises(ValueError, match="entries"):
        fit(table(spark, [[1, 2], [1, 2, 3]]), 1)
