"""Two-part regression of expression on cell group, for every contrast and gene at once.

Many cells have no molecule of a gene, so a gene is modelled in two parts:
whether it is detected (logistic) and its value where it is (linear).  Both
have the group and the cell's standardised number of detected genes as
predictors.  That number comes from a count, so cells of one side with the
same count are alike to the models: they are added up first, and a fit's
work depends on the number of different counts, not on the number of cells.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import checkpointed, ship_package

#: Groups of genes in which a contrast is fitted.
GENE_PARTS = 32
#: Genes times classes of cells that are fitted at a time.
BLOCK = 2_000_000
FITS = ("contrast_id string, gene_id string, detection_coef double, value_coef double, chisq double, df int, "
        "p_value double, reference_level double, test_level double")


class Part(NamedTuple):
    """One part's result for each gene: gain in twice the log-likelihood, group effect, and level on both sides."""

    used: np.ndarray
    gain: np.ndarray
    effect: np.ndarray
    levels: np.ndarray


def _entropy(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Greatest log-likelihood of ``a`` successes and ``b`` failures with one probability."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(a > 0, a * np.log(a / (a + b)), 0) + np.where(b > 0, b * np.log(b / (a + b)), 0)


def logistic_fit(hits: np.ndarray, cells: np.ndarray, design: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and log-likelihood for each row of ``hits`` out of ``cells``, by damped Newton steps.

    The maximum must be finite.
    """
    n, width = len(hits), design.shape[1]
    beta, squares = np.zeros((n, width)), (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)

    def likelihood(b: np.ndarray, rows: np.ndarray) -> np.ndarray:
        z = b @ design.T
        return (hits[rows] * z - cells[rows] * np.logaddexp(0, z)).sum(axis=1)

    active = np.arange(n)
    best = likelihood(beta, active)
    while len(active):
        p = 1 / (1 + np.exp(-np.clip(beta[active] @ design.T, -500, 500)))
        slope = (hits[active] - cells[active] * p) @ design
        curve = ((cells[active] * p * (1 - p)) @ squares).reshape(-1, width, width)
        curve += np.eye(width) * (1e-12 * np.trace(curve, axis1=1, axis2=2)[:, None, None] + 1e-300)
        step = np.linalg.solve(curve, slope[:, :, None])[:, :, 0]
        gain = (slope * step).sum(axis=1)
        size, found = np.ones(len(active)), np.full(len(active), -np.inf)
        while True:
            short = ~(found >= best[active]) & (size > 1e-10)
            if not short.any():
                break
            found[short] = likelihood(beta[active[short]] + size[short, None] * step[short], active[short])
            size[short & (found < best[active])] /= 2
        better = found >= best[active]
        beta[active[better]] += size[better, None] * step[better]
        best[active[better]] = found[better]
        active = active[better & (gain > 1e-13 * (1 + np.abs(found)))]
    return beta, best


def _limits(hits: np.ndarray, misses: np.ndarray, count: np.ndarray, sides: list[np.ndarray], zero: float):
    """Where the counts of detected genes separate hits from misses on every side, the likelihood's limit.

    Returns whether they do, the limiting log-likelihood, and each side's
    limiting probability at ``zero`` (nan where it isn't unique).
    """
    n = len(hits)
    apart, limit = np.zeros(n, bool), np.full(n, -np.inf)
    levels = np.full((n, len(sides)), np.inf)  # infinite: not set yet
    for sign in (1, -1):
        way, at = sign * count, sign * zero
        able, total, chance = np.ones(n, bool), np.zeros(n), np.zeros((n, len(sides)))
        for k, side in enumerate(sides):
            top = np.where((misses > 0) & side, way, -np.inf).max(axis=1)
            low = np.where((hits > 0) & side, way, np.inf).min(axis=1)
            able &= top <= low
            shared = side & (way == top[:, None])
            a, b = (hits * shared).sum(axis=1), (misses * shared).sum(axis=1)
            tie = top == low
            total += np.where(tie, _entropy(a, b), 0)
            with np.errstate(invalid="ignore"):
                mixed = np.where(tie & (at == top), a / (a + b), np.nan)
            chance[:, k] = np.where(tie & (at == top), mixed, np.where(at <= top, 0.0, np.where(at >= low, 1.0, np.nan)))
        first = able & ~apart
        levels[first] = chance[first]
        again = able & apart
        levels[again] = np.where(levels[again] == chance[again], levels[again], np.nan)
        limit = np.where(able, np.maximum(limit, total), limit)
        apart |= able
    return apart, limit, levels


def detection_part(hits: np.ndarray, cells: np.ndarray, test: np.ndarray, count: np.ndarray, x: np.ndarray | None) -> Part:
    """The logistic part for each gene's ``hits`` among ``cells`` of each class of cells."""
    n, sides = len(hits), [~test, test]
    misses = cells - hits
    a = np.stack([(hits * s).sum(axis=1) for s in sides], axis=1)
    b = np.stack([(misses * s).sum(axis=1) for s in sides], axis=1)
    mixed = (a.sum(axis=1) > 0) & (b.sum(axis=1) > 0)
    effect, levels = np.full(n, np.nan), np.full((n, 2), np.nan)
    if x is None:
        used = mixed & test.any() & (~test).any() & (cells.sum() > 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            levels = a / (a + b)
            odds = np.log(a) - np.log(b)
            effect = odds[:, 1] - odds[:, 0]
        gain = 2 * (_entropy(a, b).sum(axis=1) - _entropy(a.sum(axis=1), b.sum(axis=1)))
        return Part(used, gain, np.where(np.isfinite(effect), effect, np.nan), levels)
    used = mixed & _independent(test, count, (cells > 0)[None], np.array([cells.sum()]))[0]
    zero = _zero(count, x)
    every = np.broadcast_to(cells, hits.shape).astype(float)
    one = np.ones(len(x))

    apart, without, _ = _limits(hits, misses, count, [np.ones(len(x), bool)], zero)
    rows = np.flatnonzero(used & ~apart)
    without[rows] = logistic_fit(hits[rows], every[rows], np.stack([one, x], axis=1))[1]

    apart, full, levels = _limits(hits, misses, count, sides, zero)
    pure = (a == 0) | (b == 0)
    rows = np.flatnonzero(used & ~apart & pure.any(axis=1))
    if len(rows):  # one side is all hits or all misses: the other side alone decides the slope
        other = np.where(pure[rows, 0][:, None], test, ~test)
        beta, full[rows] = logistic_fit(hits[rows] * other, every[rows] * other, np.stack([one, x], axis=1))
        chance = 1 / (1 + np.exp(-np.clip(beta[:, 0], -500, 500)))
        levels[rows] = np.where(pure[rows], a[rows] > 0, chance[:, None])
    rows = np.flatnonzero(used & ~apart & ~pure.any(axis=1))
    if len(rows):
        beta, full[rows] = logistic_fit(hits[rows], every[rows], np.stack([one, test.astype(float), x], axis=1))
        effect[rows] = beta[:, 1]
        z = np.stack([beta[:, 0], beta[:, 0] + beta[:, 1]], axis=1)
        levels[rows] = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
    return Part(used, 2 * (full - without), effect, levels)


def _zero(count: np.ndarray, x: np.ndarray) -> float:
    """The count at which the standardised number is 0."""
    i, j = int(np.argmin(x)), int(np.argmax(x))
    return count[i] - x[i] * (count[j] - count[i]) / (x[j] - x[i])


def _independent(test: np.ndarray, count: np.ndarray, present: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the cells present outnumber the three predictors, and these aren't linearly dependent."""
    spread = np.zeros(len(present), bool)
    both = np.ones(len(present), bool)
    for side in (test, ~test):
        here = present & side
        both &= here.any(axis=1)
        spread |= np.where(here, count, -np.inf).max(axis=1) > np.where(here, count, np.inf).min(axis=1)
    return both & spread & (size > 3)


def value_part(n: np.ndarray, mean: np.ndarray, inner: np.ndarray, constant: np.ndarray, test: np.ndarray,
               count: np.ndarray, x: np.ndarray | None) -> Part:
    """The linear part, from number, mean and inner sum of squares of the values of each class of cells."""
    one, group = np.ones(len(test)), test.astype(float)
    size, present = n.sum(axis=1), n > 0
    if x is None:
        used = (present & test).any(axis=1) & (present & ~test).any(axis=1) & (size > 2)
        designs = [one[:, None], np.stack([one, group], axis=1)]
    else:
        used = _independent(test, count, present, size)
        designs = [np.stack([one, x], axis=1), np.stack([one, group, x], axis=1)]
    used = used & ~constant
    rows = np.flatnonzero(used)
    gain, effect, levels = np.zeros(len(n)), np.full(len(n), np.nan), np.full((len(n), 2), np.nan)
    if not len(rows):
        return Part(used, gain, effect, levels)
    weight, centre = n[rows], (n[rows] * mean[rows]).sum(axis=1) / size[rows]
    y = np.where(weight > 0, mean[rows] - centre[:, None], 0)
    left = []
    for design in designs:
        width = design.shape[1]
        squares = (design[:, :, None] * design[:, None, :]).reshape(len(design), -1)
        beta = np.linalg.solve((weight @ squares).reshape(-1, width, width), ((weight * y) @ design)[:, :, None])[:, :, 0]
        left.append(inner[rows].sum(axis=1) + (weight * (y - beta @ design.T) ** 2).sum(axis=1))
    whole = inner[rows].sum(axis=1) + (weight * y ** 2).sum(axis=1)
    left = [np.where(rest <= 1e-14 * whole, 0, rest) for rest in left]  # an exact fit but for rounding
    with np.errstate(divide="ignore", invalid="ignore"):
        gain[rows] = np.where(left[0] == 0, 0, size[rows] * np.log(left[0] / left[1]))
    effect[rows] = beta[:, 1]
    levels[rows] = np.stack([centre + beta[:, 0], centre + beta[:, 0] + beta[:, 1]], axis=1)
    return Part(used, gain, effect, levels)


def chi_squared_tail(value: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Upper tail of the chi-squared distribution with 1 or 2 degrees of freedom; nan with none."""
    from math import erfc, sqrt

    one = np.array([erfc(sqrt(v / 2)) for v in np.maximum(value, 0)])
    return np.where(df == 2, np.exp(-np.maximum(value, 0) / 2), np.where(df == 1, one, np.nan))


def _fit(key: tuple, found: pd.DataFrame, classes: pd.DataFrame) -> pd.DataFrame:
    """Fit the genes of ``found``, whose cells lie in ``classes`` of side and number of detected genes."""
    names = [c.split(" ")[0] for c in FITS.split(", ")]
    if found.empty:
        return pd.DataFrame(columns=names)
    classes = classes.sort_values(["n_detected", "side"]).reset_index(drop=True)
    test, count = (classes["side"] == "test").to_numpy(), classes["n_detected"].to_numpy(float)
    cells = classes["cells"].to_numpy(float)
    x = classes["ngeneson"].to_numpy(float)
    x = None if np.isnan(x).any() else x
    place = found.merge(classes[["side", "n_detected"]].reset_index(names="place"), on=["side", "n_detected"])
    codes, genes = pd.factorize(place["gene_id"], sort=True)
    place = place.assign(code=codes).sort_values("code")
    step, out = max(1, BLOCK // len(classes)), []
    for start in range(0, len(genes), step):
        stop = min(start + step, len(genes))
        part = place.iloc[np.searchsorted(place["code"], start):np.searchsorted(place["code"], stop)]
        at = (part["code"].to_numpy() - start, part["place"].to_numpy())
        n, mean, inner = np.zeros((3, stop - start, len(classes)))
        size, middle = part["n"].to_numpy(float), part["mean"].to_numpy()
        np.add.at(n, at, size)
        np.add.at(mean, at, size * middle)
        mean /= np.maximum(n, 1)
        np.add.at(inner, at, part["inner"].to_numpy() + size * (middle - mean[at]) ** 2)
        span = part.groupby("code").agg(low=("low", "min"), high=("high", "max"))
        detection = detection_part(n, cells, test, count, x)
        value = value_part(n, mean, inner, (span["low"] == span["high"]).to_numpy(), test, count, x)
        chisq = sum(np.where(p.used, np.maximum(p.gain, 0), 0) for p in (detection, value))
        df = detection.used.astype(int) + value.used
        with np.errstate(invalid="ignore"):
            levels = np.where((df == 2)[:, None], detection.levels * value.levels, np.nan)
        out.append(pd.DataFrame({
            "contrast_id": key[0], "gene_id": genes[start:stop], "detection_coef": np.where(detection.used, detection.effect, np.nan),
            "value_coef": np.where(value.used, value.effect, np.nan), "chisq": chisq, "df": df.astype(np.int32),
            "p_value": chi_squared_tail(chisq, df), "reference_level": levels[:, 0], "test_level": levels[:, 1]}))
    return pd.concat(out)[names]


def fit_hurdle(values: DataFrame, members: DataFrame, kept_genes: DataFrame, rates: DataFrame,
               value: str = "logcounts") -> DataFrame:
    """Fit both parts and test the group by likelihood ratio, one row per contrast and kept gene.

    ``values`` holds the entries (``cell_id``, ``gene_id``, ``value``), an
    absent one meaning 0; ``members`` the side of each contrast's cells;
    ``rates`` their ``n_detected`` and ``ngeneson``, which is left out of a
    contrast where it is null.  A part is unused when its response is
    constant, its predictors are linearly dependent or its cells don't
    outnumber them.  Coefficients are null for an unused part and where the
    likelihood has its maximum at infinity; its limit still counts.
    ``reference_level`` and ``test_level`` are the expected values of the two
    sides at the mean number of detected genes.
    """
    ship_package(values.sparkSession)
    placed = checkpointed(members.join(rates, ["contrast_id", "cell_id"]))
    classes = placed.groupBy("contrast_id", "side", "n_detected").agg(
        F.count("*").alias("cells"), F.first("ngeneson").alias("ngeneson"))
    # cells with the same side and count in every contrast are added up before their entries meet the contrasts
    places = placed.groupBy("cell_id").agg(F.sort_array(F.collect_list(F.struct("contrast_id", "side", "n_detected"))).alias("places"))
    kinds = checkpointed(places.select("places").distinct().withColumn("kind", F.monotonically_increasing_id()))
    sums = (values.where(F.col(value) > 0).select("cell_id", "gene_id", F.col(value).alias("v"))
            .join(places.join(kinds, "places").select("cell_id", "kind"), "cell_id").groupBy("kind", "gene_id")
            .agg(F.count("*").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("*")).alias("inner"),
                 F.min("v").alias("low"), F.max("v").alias("high")))
    detected = (sums.join(kinds, "kind").select("gene_id", "n", "mean", "inner", "low", "high", F.inline("places"))
                .join(kept_genes.select("contrast_id", "gene_id"), ["contrast_id", "gene_id"], "left_semi")
                .withColumn("part", F.pmod(F.hash("gene_id"), F.lit(GENE_PARTS))))
    # the classes of a contrast are as many as different counts of detected genes, so each part can have them all
    everywhere = classes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GENE_PARTS - 1))))
    everywhere = everywhere.toDF(*everywhere.columns)  # both tables stem from one: own columns for each
    fits = (detected.groupBy("contrast_id", "part").cogroup(everywhere.groupBy("contrast_id", "part"))
            .applyInPandas(_fit, FITS))
    missing = [F.nanvl(c, F.lit(None).cast("double")).alias(c) if t == "double" else F.col(c) for c, t in fits.dtypes]
    return fits.select(*missing)


def adjust_fdr(tests: DataFrame, by: str = "contrast_id", p_value: str = "p_value", key: str = "gene_id") -> DataFrame:
    """Add ``fdr``: p-values adjusted for the false discovery rate within ``by``; nulls don't count and stay null."""
    rising = Window.partitionBy(by).orderBy(F.col(p_value).asc_nulls_last(), key)
    known = F.count(p_value).over(Window.partitionBy(by))
    ranked = tests.withColumn("raw_fdr", F.col(p_value) * known / F.row_number().over(rising))
    least = F.min("raw_fdr").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return ranked.withColumn("fdr", F.when(F.col(p_value).isNotNull(), F.least(least, F.lit(1.0)))).drop("raw_fdr")


def gene_effects(fits: DataFrame, means: DataFrame, contrasts: DataFrame) -> DataFrame:
    """Fold change, false discovery rate and compared groups of every fitted gene.

    ``coef`` is the difference of the sides' expected values over ln 2.
    Where it can't be computed though the test says something, the
    contrast's least coefficient stands in for a gene higher on the test
    side, else the greatest, and ``filled`` is true.
    """
    coef = (F.col("test_level") - F.col("reference_level")) / F.log(F.lit(2.0))
    contrast = Window.partitionBy("contrast_id")
    found = (adjust_fdr(fits).withColumn("own", coef)
             .withColumns({"least": F.min("own").over(contrast), "greatest": F.max("own").over(contrast)})
             .join(means.select("contrast_id", "gene_id", "test_higher"), ["contrast_id", "gene_id"], "left"))
    spare = F.when(F.col("own").isNull() & (F.col("p_value") < 1), F.when(F.col("test_higher"), F.col("least")).otherwise(F.col("greatest")))
    return (found.withColumn("spare", spare).join(contrasts.select("contrast_id", "reference", "test"), "contrast_id")
            .select("contrast_id", "gene_id", "reference", "test", "p_value", "fdr", F.coalesce("own", "spare").alias("coef"),
                    F.col("spare").isNotNull().alias("filled")))
