"""The two-part model against a plain fit of single cells, and planted effects."""

import math

import numpy as np
import pandas as pd
import pytest

from helixframe.operators import hurdle
from helixframe.operators.contrasts import detection_rate
from helixframe.operators.hurdle import FITS, adjust_fdr, fit_hurdle, gene_effects


def _logistic(y, design, shrink=1e-9):
    """Log-likelihood and coefficients by Newton steps over single cells, kept finite by a tiny penalty."""
    beta = np.zeros(design.shape[1])

    def height(b):
        z = design @ b
        return (y * z - np.logaddexp(0, z)).sum() - shrink * b @ b / 2

    for _ in range(3000):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + shrink * np.eye(len(beta))
        step, size = np.linalg.solve(curve, design.T @ (y - p) - shrink * beta), 1.0
        while height(beta + size * step) < height(beta) and size > 1e-12:
            size /= 2
        beta = beta + size * step
        if np.abs(size * step).max() < 1e-10:
            break
    z = design @ beta
    return (y * z - np.logaddexp(0, z)).sum(), beta


def _expected(v, test, x):
    """chisq, df, detection and value coefficient (None where there is none) of one gene."""
    one, seen = np.ones(len(v)), v > 0
    small, full = np.stack([one, x], 1), np.stack([one, test, x], 1)
    chisq, df, coefs = 0.0, 0, [None, None]
    if 0 < seen.sum() < len(v) and np.linalg.matrix_rank(full) == 3 and len(v) > 3:
        a, b = _logistic(seen.astype(float), small)[0], _logistic(seen.astype(float), full)
        chisq, df, coefs[0] = chisq + 2 * (b[0] - a), df + 1, b[1][1] if np.abs(b[1]).max() < 12 else None
    if seen.sum() > 3 and np.linalg.matrix_rank(full[seen]) == 3 and len(set(v[seen])) > 1:
        rest = [np.linalg.lstsq(d[seen], v[seen], rcond=None) for d in (small, full)]
        left = [((v[seen] - d[seen] @ r[0]) ** 2).sum() for d, r in zip((small, full), rest, strict=True)]
        chisq, df, coefs[1] = chisq + seen.sum() * math.log(left[0] / left[1]), df + 1, rest[1][0][1]
    return chisq, df, *coefs


def test_fits_equal_a_fit_of_single_cells(spark):
    rng = np.random.default_rng(4)
    n = 60
    test = np.arange(n) % 3 == 0
    count = rng.integers(3, 12, n)
    x = (count - count.mean()) / count.std(ddof=1)
    values = {f"g{i:02d}": np.where(rng.random(n) < rng.uniform(0.1, 0.95), rng.normal(3 + i % 3 * test, 0.5, n), 0).clip(0) for i in range(25)}
    # made up: genes whose likelihood has no finite maximum, or that leave a part unused
    values["one_side"] = np.where(test, values["g00"], 0)
    values["all_of_one_side"] = np.where(test, 2 + rng.random(n), values["g01"])
    values["by_count"] = np.where(count >= 7, 1 + rng.random(n), 0)
    values["by_count_but_ties"] = np.where((count > 7) | ((count == 7) & (np.arange(n) % 2 == 0)), 1 + rng.random(n), 0)
    values["everywhere"] = 1 + rng.random(n)
    values["constant"] = np.where(rng.random(n) < 0.5, 1.5, 0)
    values["two_cells"] = np.where(np.arange(n) < 2, 1 + rng.random(n), 0)
    cells = spark.createDataFrame([("c", str(i), "test" if t else "reference", int(k), float(z)) for i, (t, k, z) in
                                   enumerate(zip(test, count, x, strict=True))],
                                  "contrast_id string, cell_id string, side string, n_detected long, ngeneson double")
    entries = spark.createDataFrame([(str(i), g, float(v)) for g, row in values.items() for i, v in enumerate(row) if v > 0],
                                    "cell_id string, gene_id string, logcounts double")
    kept = entries.selectExpr("'c' as contrast_id", "gene_id").distinct()
    fits = {r["gene_id"]: r for r in fit_hurdle(entries, cells.select("contrast_id", "cell_id", "side"), kept,
                                                cells.drop("side")).collect()}
    assert set(fits) == set(values)
    for gene, v in values.items():
        chisq, df, detection, value = _expected(v, test, x)
        got = fits[gene]
        assert got["df"] == df, gene
        assert got["chisq"] == pytest.approx(max(chisq, 0), abs=2e-4), gene
        assert got["value_coef"] == (None if value is None else pytest.approx(value)), gene
        assert got["detection_coef"] == (None if detection is None else pytest.approx(detection, abs=1e-4)), gene
    assert fits["one_side"]["df"] == 1 and fits["one_side"]["value_coef"] is None
    assert fits["all_of_one_side"]["detection_coef"] is None and fits["all_of_one_side"]["test_level"] > 2
    def typical(shift):
        return np.median([fits[f"g{i:02d}"]["p_value"] for i in range(25) if i % 3 == shift])

    assert typical(2) < 0.001 < 0.1 < typical(0)


def test_without_a_covariate_the_sides_decide(spark):
    cells = spark.createDataFrame([("c", str(i), "test" if i % 2 else "reference", 1, None) for i in range(20)],
                                  "contrast_id string, cell_id string, side string, n_detected long, ngeneson double")
    entries = spark.createDataFrame([(str(i), "g", 1.0 + i % 2 + i / 100) for i in range(15)],
                                    "cell_id string, gene_id string, logcounts double")
    row = fit_hurdle(entries, cells.select("contrast_id", "cell_id", "side"), entries.selectExpr("'c' contrast_id", "gene_id").distinct(),
                     cells.drop("side")).first()
    assert row["df"] == 2 and row["value_coef"] == pytest.approx(1, abs=0.05)
    assert row["detection_coef"] == pytest.approx(math.log(7 / 3) - math.log(8 / 2))
    assert row["reference_level"] == pytest.approx(0.8 * 1.07)


def test_effects_are_filled_and_adjusted(spark):
    rows = [("c", "a", 0.0, 0.0, 1.0, 2, 0.01, 1.0, 2.0), ("c", "b", 0.0, 0.0, 1.0, 2, 0.02, 2.0, 1.0), ("c", "d", None, 0.0, 1.0, 1, 0.04, None, None),
            ("c", "e", None, None, 0.0, 0, None, None, None), ("c", "f", None, 0.0, 1.0, 1, 0.021, None, None), ("e", "a", None, 0.0, 0.5, 1, 0.5, None, None)]
    fits = spark.createDataFrame(rows, FITS)
    means = spark.createDataFrame([(r[0], r[1], r[1] != "f") for r in rows], "contrast_id string, gene_id string, test_higher boolean")
    contrasts = spark.createDataFrame([("c", ["x"], ["y"]), ("e", ["y"], ["x"])], "contrast_id string, reference array<string>, test array<string>")
    got = {(r["contrast_id"], r["gene_id"]): (r["fdr"], r["coef"], r["filled"]) for r in gene_effects(fits, means, contrasts).collect()}
    one = 1 / math.log(2)
    assert got[("c", "a")] == (pytest.approx(0.028), pytest.approx(one), False)
    assert got[("c", "b")] == (pytest.approx(0.028), pytest.approx(-one), False)
    assert got[("c", "f")] == (pytest.approx(0.028), pytest.approx(one), True)
    assert got[("c", "d")] == (pytest.approx(0.04), pytest.approx(-one), True)
    assert got[("c", "e")] == (None, None, False)
    assert got[("e", "a")] == (0.5, None, False)
    assert adjust_fdr(fits.limit(0)).count() == 0


def test_sums_of_one_class_may_come_in_parts():
    classes = pd.DataFrame({"side": ["test", "reference"] * 2, "n_detected": [3, 3, 5, 5], "cells": [6, 5, 4, 7],
                            "ngeneson": [-1.0, -1.0, 1.0, 1.0]})

    def sums(*groups):
        return pd.DataFrame([{"gene_id": "g", "side": side, "n_detected": count, "n": len(v), "mean": np.mean(v),
                              "inner": np.var(v) * len(v), "low": min(v), "high": max(v)} for side, count, v in groups])
    others = [("reference", 3, [1.0, 2.5]), ("test", 5, [2.0, 2.2]), ("reference", 5, [0.5, 3.0, 1.0])]
    whole = hurdle._fit(("c", 0), sums(("test", 3, [1.0, 2.0, 4.0]), *others), classes)
    parts = hurdle._fit(("c", 0), sums(("test", 3, [1.0, 2.0]), ("test", 3, [4.0]), *others), classes)
    pd.testing.assert_frame_equal(whole, parts, rtol=1e-9)


def test_detected_genes_are_counted_before_the_contrasts(spark, capsys):
    entries = spark.createDataFrame([("x", "a", 1), ("x", "b", 2), ("x", "d", 1), ("y", "a", 3), ("z", "c", 1)],
                                    "cell_id string, gene_id string, umi_count long")
    members = spark.createDataFrame([(c, cell) for c in ("one", "two") for cell in "xyz"], "contrast_id string, cell_id string")
    kept = spark.createDataFrame([("one", "a"), ("one", "b"), ("two", "a"), ("two", "c")], "contrast_id string, gene_id string")
    rates = detection_rate(entries, members, kept)
    got = {(r["contrast_id"], r["cell_id"]): r["n_detected"] for r in rates.collect()}
    assert got == {("one", "x"): 2, ("one", "y"): 1, ("one", "z"): 0, ("two", "x"): 1, ("two", "y"): 1, ("two", "z"): 1}
    rates.explain()
    assert "LeftSemi" not in capsys.readouterr().out  # entries would be repeated for each contrast first
