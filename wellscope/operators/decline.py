"""Decline-curve fitting for every well in one Spark job.

Three Arps curves are fitted to each well's oil volumes by bounded least
squares in barrels, over the rows with oil > 0, with time ``t`` the row
position (0-based) in the date-ordered history:

* hyperbolic  ``q = qi / (1 + b*di*t)^(1/b)``, b in [0.05, 2]
* exponential ``q = qi * exp(-di*t)``            (reported b = 0)
* harmonic    ``q = qi / (1 + di*t)``            (reported b = 1)

with qi in [1, 50000] and di in [0.001, 0.35].

How it runs: wells are already one row each with their oil array
(``series.well_series``), so the fit is a scalar pandas UDF over Arrow
batches of wells - no grouping, no Python per row. Inside a batch the search
is vectorised across wells:

1. For a fixed curve shape the best scale has a closed form,
   ``qi = clamp(sum(y f) / sum(f f), 1, 50000)``, because the squared error
   is a convex quadratic in ``qi``. That leaves ``di`` (and ``b``).
2. A global grid (geometric in ``di``, linear in ``b``) is scored for all
   wells at once with two matrix products.
3. Each well's best grid point is refined by a shrinking local grid search
   (bounds respected, the centre always kept, so the error never rises).

To replay a history month by month, ``prefix_fits`` fits the curves to every
prefix of it. All curves and their squares are combinations of their own
values in some 25 months (``key_months``), so running sums over the history, one for each of
these months, give the error of any curve for any prefix, however long.

The choice between models and the fallback rules are Spark expressions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellscope.functions.numeric import round_half_up

# Parameter bounds of the fits.
QI_MIN, QI_MAX = 1.0, 50000.0
DI_MIN, DI_MAX = 0.001, 0.35
B_MIN, B_MAX = 0.05, 2.0

# Eligibility: at least this many rows and positive rows.
MIN_ROWS = 6
MIN_POSITIVE_ROWS = 4

# Fallback curve used when a well cannot be fitted.
FALLBACK_DI = 0.05
FALLBACK_B = 0.9

MODEL_ORDER = ["hyperbolic", "exponential", "harmonic"]

# Wells per vectorised chunk inside one Arrow batch (bounds Python memory).
_CHUNK = 128
_GRID_DI = 96
_GRID_B = 40
_LEVELS = 10
# Prefixes whose errors on the whole grid are compared at once (they fit in a processor's cache).
_GRID_ROWS = 8

# Replays: the largest error of a curve of scale 1 rebuilt from its key months, which are chosen for lengths in these steps.
KEY_MONTH_ERROR = 1e-10
MONTH_STEP = 40
_key_months: dict[int, tuple[np.ndarray, np.ndarray]] = {}

FIT_FIELDS = [
    ("hyp_qi", "double"), ("hyp_di", "double"), ("hyp_b", "double"),
    ("hyp_sse", "double"), ("hyp_r2", "double"),
    ("exp_qi", "double"), ("exp_di", "double"), ("exp_sse", "double"), ("exp_r2", "double"),
    ("har_qi", "double"), ("har_di", "double"), ("har_sse", "double"), ("har_r2", "double"),
]
FIT_SCHEMA = T.StructType([T.StructField(name, T.DoubleType()) for name, _ in FIT_FIELDS])


# --------------------------------------------------------------------------
# Curve shapes (qi = 1). ``p`` holds parameters on the last axis.

def _shape_hyp(p: np.ndarray, t: np.ndarray) -> np.ndarray:
    di, b = p[..., 0:1], p[..., 1:2]
    return np.exp(-np.log1p(b * di * t) / b)


def _shape_exp(p: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.exp(-p[..., 0:1] * t)


def _shape_har(p: np.ndarray, t: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + p[..., 0:1] * t)


def _to_params(u: np.ndarray, log_axes: tuple[bool, ...]) -> np.ndarray:
    out = u.copy()
    for i, is_log in enumerate(log_axes):
        if is_log:
            out[..., i] = np.exp(u[..., i])
    return out


# Months, and for each row the weights with which curves and squared curves in these months add up to sums over its history.
Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


class Family:
    """One curve family: its shape, and the grid of its parameters."""

    def __init__(self, shape, lows: tuple[float, ...], highs: tuple[float, ...], log_axes: tuple[bool, ...], sizes: tuple[int, ...]):
        self.shape, self.log_axes = shape, log_axes
        self.low, self.high = (np.array([np.log(v) if lg else v for v, lg in zip(x, log_axes)]) for x in (lows, highs))
        axes = [np.linspace(a, b, n) for a, b, n in zip(self.low, self.high, sizes)]
        self.grid = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, len(lows))
        self.step = (self.high - self.low) / (np.array(sizes) - 1)

    def curves(self, u: np.ndarray, t: np.ndarray) -> np.ndarray:
        return self.shape(_to_params(u, self.log_axes), t)

    def best_of_sums(self, sums: Sums) -> np.ndarray:
        """The best grid point of each row of ``sums``: the whole grid is scored with two matrix products."""
        t, y, m = sums
        shapes = self.curves(self.grid, t).T
        squares, rows = shapes * shapes, range(0, len(y), _GRID_ROWS)
        return self.grid[np.concatenate([_least_error(y[i:i + _GRID_ROWS] @ shapes, m[i:i + _GRID_ROWS] @ squares) for i in rows])]

    def refine(self, y: np.ndarray, m: np.ndarray, centre: np.ndarray, sums: Sums | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search ever smaller grids around ``centre``; returns the parameters, qi and the squared error of each row.

        The search compares curves in the months of ``sums``, if given, else in all months.
        """
        t, rows, d = np.arange(y.shape[1], dtype=np.float64), np.arange(len(y)), len(self.low)
        at, sum_y, sum_m = sums or (t, y, m)
        half = np.tile(self.step, (len(y), 1))
        offsets = np.stack(np.meshgrid(*([np.linspace(-1.0, 1.0, 5)] * d), indexing="ij"), axis=-1).reshape(-1, d)
        centre_idx = int(np.argmin(np.abs(offsets).sum(axis=1)))
        for _ in range(_LEVELS):
            cand = np.clip(centre[:, None, :] + offsets[None, :, :] * half[:, None, :], self.low, self.high)
            s = self.curves(cand, at[None, None, :])   # (rows, candidates, months)
            num, den = (s @ sum_y[:, :, None])[..., 0], ((s * s) @ sum_m[:, :, None])[..., 0]
            q = np.clip(num / den, QI_MIN, QI_MAX)
            # the error without its constant part, which all candidates share
            err = q * q * den - 2.0 * q * num
            pick = np.argmin(err, axis=1)
            # keep the centre on exact ties so the search never drifts uphill
            pick = np.where(err[rows, centre_idx] <= err[rows, pick], centre_idx, pick)
            interior = np.all(np.abs(offsets[pick]) < 1.0, axis=1)
            centre = cand[rows, pick]
            half = np.where(interior[:, None], half * 0.5, half)
        s = self.curves(centre, t[None, :])
        q = np.clip((s * y).sum(axis=1) / (s * s * m).sum(axis=1), QI_MIN, QI_MAX)
        resid = (y - q[:, None] * s) * m
        return _to_params(centre, self.log_axes), q, (resid * resid).sum(axis=1)


def _least_error(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """The column with the least squared error in each row, given sums of ``y*f`` and ``f*f``; a row without months takes any."""
    with np.errstate(divide="ignore", invalid="ignore"):
        qi = num / den
    np.clip(qi, QI_MIN, QI_MAX, out=qi)
    error = qi * qi
    error *= den
    qi *= 2.0
    qi *= num
    error -= qi
    return np.argmin(error, axis=1)


FAMILIES = [
    Family(_shape_hyp, (DI_MIN, B_MIN), (DI_MAX, B_MAX), (True, False), (_GRID_DI, _GRID_B)),
    Family(_shape_exp, (DI_MIN,), (DI_MAX,), (True,), (_GRID_DI * 4,)),
    Family(_shape_har, (DI_MIN,), (DI_MAX,), (True,), (_GRID_DI * 4,)),
]


def key_months(n: int) -> tuple[np.ndarray, np.ndarray]:
    """A few of ``n`` months, and how values in them combine to the values in every month, for all curves and their squares.

    Each step takes the month that the months taken so far explain worst, until all are explained to KEY_MONTH_ERROR.
    """
    t = np.arange(n, dtype=np.float64)
    curves = np.concatenate([f.curves(f.grid[::4], t) for f in FAMILIES])
    curves = np.concatenate([curves, curves * curves])
    left, taken = curves.copy(), []
    while len(taken) < n and np.abs(left).max() > KEY_MONTH_ERROR:
        taken.append(int((left * left).sum(axis=0).argmax()))
        unit = left[:, taken[-1]] / np.linalg.norm(left[:, taken[-1]])
        left -= np.outer(unit, unit @ left)
    return t[taken], np.linalg.lstsq(curves[:, taken], curves, rcond=None)[0]


def _months_and_weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Key months for histories of ``n`` months, and the weights of each month in them."""
    steps = -(-n // MONTH_STEP)
    if steps not in _key_months:
        _key_months[steps] = key_months(steps * MONTH_STEP)
    months, weights = _key_months[steps]
    return months, weights[:, :n].T


def _prefix_sums(y: np.ndarray, m: np.ndarray) -> Sums:
    """The sums of every prefix of one well's oil ``y`` and its producing months ``m``."""
    months, weights = _months_and_weights(len(y))
    return months, np.cumsum(y[:, None] * weights, axis=0), np.cumsum(m[:, None] * weights, axis=0)


def _fits_from(y: np.ndarray, m: np.ndarray, starts: list[np.ndarray], sums: Sums | None = None) -> np.ndarray:
    """The fields of FIT_FIELDS for each row of oil, from the best grid point of each family."""
    columns = []
    for family, start in zip(FAMILIES, starts):
        params, qi, sse = family.refine(y, m, start, sums)
        columns += [qi, *params.T, sse, _r2(y, m, sse)]
    return np.column_stack(columns)


def _r2(y: np.ndarray, m: np.ndarray, sse: np.ndarray) -> np.ndarray:
    cnt = m.sum(axis=1)
    mean = (y * m).sum(axis=1) / cnt
    dev = (y - mean[:, None]) * m
    constant = np.where(m > 0, y, -np.inf).max(axis=1) == np.where(m > 0, y, np.inf).min(axis=1)
    sst = np.where(constant, 0.0, (dev * dev).sum(axis=1))  # the mean of equal values may be off by rounding
    with np.errstate(divide="ignore", invalid="ignore"):
        r2 = np.where(sst > 0, 1.0 - sse / np.where(sst > 0, sst, 1.0),
                      np.where(sse <= 1e-9, 1.0, 0.0))
    return np.clip(r2, -1.0, 1.0)


def _eligible(oil: np.ndarray) -> np.ndarray:
    """For each prefix of a history, whether curves can be fitted to it."""
    peak = np.maximum.accumulate(oil)
    return ((np.arange(1, len(oil) + 1) >= MIN_ROWS) & (np.cumsum(oil > 0) >= MIN_POSITIVE_ROWS)
            & (peak >= QI_MIN) & (peak <= QI_MAX))


def fit_oil_arrays(oil_arrays: list) -> pd.DataFrame:
    """Fit the three curves to each oil array; NaN rows for ineligible wells."""
    out = np.full((len(oil_arrays), len(FIT_FIELDS)), np.nan)
    arrays = [np.asarray(a, dtype=np.float64) for a in oil_arrays]
    eligible = [i for i, a in enumerate(arrays) if a.size and _eligible(a)[-1]]
    # wells of similar length share a chunk, so little of a chunk is padding
    eligible.sort(key=lambda i: len(arrays[i]))
    for start in range(0, len(eligible), _CHUNK):
        idx = eligible[start:start + _CHUNK]
        y = np.zeros((len(idx), max(len(arrays[i]) for i in idx)))
        for r, i in enumerate(idx):
            y[r, :arrays[i].size] = np.maximum(arrays[i], 0.0)
        m = (y > 0).astype(np.float64)
        months, weights = _months_and_weights(y.shape[1])
        sums = months, y @ weights, m @ weights
        out[idx] = _fits_from(y, m, [f.best_of_sums(sums) for f in FAMILIES], sums)
    return pd.DataFrame(out, columns=[name for name, _ in FIT_FIELDS])


def fit_prefixes(oil: np.ndarray) -> np.ndarray:
    """The fits of every prefix of one well's oil, one row of FIT_FIELDS each; NaN for ineligible prefixes."""
    oil = np.asarray(oil, dtype=np.float64)
    out = np.full((len(oil), len(FIT_FIELDS)), np.nan)
    if not len(oil):
        return out
    y = np.maximum(oil, 0.0)
    m, chosen = (y > 0).astype(np.float64), np.flatnonzero(_eligible(oil))
    if not len(chosen):
        return out
    months, sum_y, sum_m = _prefix_sums(y, m)
    starts = [f.best_of_sums((months, sum_y[chosen], sum_m[chosen])) for f in FAMILIES]
    for first in range(0, len(chosen), _CHUNK):
        part = slice(first, first + _CHUNK)
        rows = chosen[part]
        known = np.arange(rows[-1] + 1) <= rows[:, None]
        out[rows] = _fits_from(y[:rows[-1] + 1] * known, m[:rows[-1] + 1] * known, [x[part] for x in starts], (months, sum_y[rows], sum_m[rows]))
    return out


@F.pandas_udf(FIT_SCHEMA)
def _fit_udf(oil: pd.Series) -> pd.DataFrame:
    return fit_oil_arrays(list(oil))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _prefix_udf(oil: pd.Series) -> pd.Series:
    return pd.Series([fit_prefixes(x).ravel() for x in oil])


# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --------------------------------------------------------------------------
# Spark side

def fit_columns(series: DataFrame) -> DataFrame:
    """Add the raw fits of all three curves (struct ``fit``) to ``well_series``.

    Ineligible wells get nulls; the UDF sees only the oil array. Fits that are there already stay.
    """
    return series if "fit" in series.columns else series.withColumn("fit", _fit_udf(F.col("oil")))


def prefix_series(series: DataFrame) -> DataFrame:
    """``well_series`` as it stood after each stored month, with the raw fits at that time.

    One row per well and prefix of its history: ``n`` months, arrays cut after them, and ``fit``.
    """
    fields, k = len(FIT_FIELDS), F.col("k")
    rows = series.withColumn("_fits", _prefix_udf(F.col("oil"))).withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    fit = F.struct(*[F.element_at("_fits", (k - 1) * fields + i).alias(name) for i, (name, _) in enumerate(FIT_FIELDS, 1)])
    return rows.withColumns({"fit": fit, "n": k.cast("long"), **{x: F.slice(x, F.lit(1), k) for x in ("dates", "oil", "gas", "water")}}).drop("_fits", "k")


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def fit_family_table(series_with_fit: DataFrame, family: str) -> DataFrame:
    """One row per fitted well for one family: qi, di, (b), sse, r2."""
    prefix = {"hyperbolic": "hyp", "exponential": "exp", "harmonic": "har"}[family]
    cols = ["qi", "di"] + (["b"] if family == "hyperbolic" else []) + ["sse", "r2"]
    return (series_with_fit
            .where(~F.isnan(F.col(f"fit.{prefix}_qi")) & F.col(f"fit.{prefix}_qi").isNotNull())
            .select("well_id", *[F.col(f"fit.{prefix}_{c}").alias(c) for c in cols]))


def fallback_reason(n: Column, positives: Column, peak: Column) -> Column:
    return (F.when(n < MIN_ROWS, F.lit(f"fewer than {MIN_ROWS} months of history; fallback curve used"))
            .when(positives < MIN_POSITIVE_ROWS,
                  F.lit(f"fewer than {MIN_POSITIVE_ROWS} producing months; fallback curve used"))
            .when((peak < QI_MIN) | (peak > QI_MAX),
                  F.lit("peak oil outside the fit bounds; fallback curve used")))


def choose_model(series_with_fit: DataFrame) -> DataFrame:
    """Pick the best curve per well, or the fallback.

    Adds ``model_name, qi, di, b, r2, fitted, message``. R2 values are
    compared at 9 decimals; ties go hyperbolic, exponential, harmonic.
    """
    fit = F.col("fit")
    positives = F.size(F.filter("oil", lambda x: x > 0))
    reason = fallback_reason(F.col("n"), positives, F.col("peak"))

    def cand(rank: int, name: str, prefix: str, b: Column) -> Column:
        r2 = _nan_to_null(fit[f"{prefix}_r2"])
        return F.struct(round_half_up(r2, 9).alias("key"), F.lit(-rank).alias("neg_rank"),
                        F.lit(name).alias("model_name"), fit[f"{prefix}_qi"].alias("qi"),
                        fit[f"{prefix}_di"].alias("di"), b.alias("b"), r2.alias("r2"))

    best = F.array_max(F.array_compact(F.array(
        F.when(~F.isnan(fit["hyp_r2"]), cand(0, "hyperbolic", "hyp", fit["hyp_b"])),
        F.when(~F.isnan(fit["exp_r2"]), cand(1, "exponential", "exp", F.lit(0.0))),
        F.when(~F.isnan(fit["har_r2"]), cand(2, "harmonic", "har", F.lit(1.0))))))
    fallback_qi = F.greatest(F.col("peak"), F.lit(1.0))
    df = series_with_fit.withColumns({"_best": best, "_reason": reason})
    df = df.withColumn("fitted", F.col("_reason").isNull() & F.col("_best").isNotNull())
    use_fit = F.col("fitted")
    return df.withColumns({
        "model_name": F.when(use_fit, F.col("_best.model_name")).otherwise(F.lit("fallback")),
        "qi": F.when(use_fit, F.col("_best.qi")).otherwise(fallback_qi),
        "di": F.when(use_fit, F.col("_best.di")).otherwise(F.lit(FALLBACK_DI)),
        "b": F.when(use_fit, F.col("_best.b")).otherwise(F.lit(FALLBACK_B)),
        "r2": F.when(use_fit, F.col("_best.r2")).otherwise(F.lit(0.0)),
        "message": F.when(use_fit, F.concat(F.lit("best fit: "), F.col("_best.model_name")))
                    .otherwise(F.coalesce(F.col("_reason"),
                                          F.lit("no curve could be fitted; fallback curve used"))),
    }).drop("_best", "_reason")


def curve(model: Column, qi: Column, di: Column, b: Column, t: Column) -> Column:
    """Value of the chosen curve at ``t`` (negative t is treated as 0).

    Fallback wells use their hyperbolic fallback parameters.
    """
    tt = F.greatest(t.cast("double"), F.lit(0.0))
    return (F.when(model == "exponential", qi * F.exp(-di * tt))
            .when(model == "harmonic", qi / (1 + di * tt))
            .otherwise(qi / F.pow(1 + b * di * tt, 1 / b)))


def model_curve(t: Column) -> Column:
    """``curve`` over the standard column names of ``choose_model``."""
    return curve(F.col("model_name"), F.col("qi"), F.col("di"), F.col("b"), t)
