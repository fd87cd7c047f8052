"""Exact and approximate order statistics without sorting a column on one task.

``kth_values`` narrows equal-width value histograms until the bucket of the wanted value
holds no other.  One small aggregate a round serves all columns, and memory never depends
on the number of rows or distinct values, unlike Spark's exact ``percentile`` aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabweave.functions.values import present

_BUCKETS = 4096
_INF = float("inf")


def _bucket(v: Column, lo: float, hi: float) -> Column:
    """Number of the equal-width bucket between ``lo`` and ``hi``; infinite values have their own."""
    unit = 0.5 if math.isinf(hi - lo) else 1.0
    share = (v * unit - lo * unit) / (hi * unit - lo * unit) if hi > lo else F.lit(0.0)
    finite = F.least(F.floor(share * _BUCKETS), F.lit(_BUCKETS - 1))
    return F.when(v == -_INF, -1).when(v == _INF, _BUCKETS).otherwise(finite).cast("int")


def kth_values(df: DataFrame, wanted: list[tuple[str, int]]) -> list[float | None]:
    """For each (column, k) the k-th smallest (from 1) present value as a double, or None."""
    cols = sorted({c for c, _ in wanted})
    values = df.select(*[F.when(present(F.col(c), df.schema[c].dataType), F.col(c).cast("double")).alias(f"v{i}")
                         for i, c in enumerate(cols)]).persist()
    ends = values.agg(*[f(F.when(F.abs(v) < _INF, v)) for i in range(len(cols)) for v in [F.col(f"v{i}")]
                        for f in (F.min, F.max)], *[F.count(f"v{i}") for i in range(len(cols))]).collect()[0]
    found: list[float | None] = [None] * len(wanted)
    left = {}
    for t, (c, k) in enumerate(wanted):
        i = cols.index(c)
        if 1 <= k <= ends[2 * len(cols) + i]:
            left[t] = (F.col(f"v{i}"), k, ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0)
    narrowed = False
    while left:
        parts = [F.when(v.between(lo, hi) if narrowed else v.isNotNull(),
                        F.struct(F.lit(t).alias("t"), v.alias("v"), _bucket(v, lo, hi).alias("b")))
                 for t, (v, _, lo, hi) in left.items()]
        rows = values.select(F.explode(F.array_compact(F.array(*parts))).alias("p")).select("p.*")
        hist = rows.groupBy("t", "b").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                          F.max("v").alias("hi")).orderBy("t", "b").collect()
        for t, (v, k, _, _) in list(left.items()):
            for r in hist:
                if r["t"] == t:
                    if k <= r["n"]:
                        left[t] = (v, k, r["lo"], r["hi"])
                        break
                    k -= r["n"]
            if left[t][2] == left[t][3]:
                found[t] = left.pop(t)[2]
        narrowed = True
    values.unpersist()
    return found


def kth_value(df: DataFrame, col: str, k: int) -> float | None:
    """The k-th smallest (1-based) present value of ``col`` as a double."""
    return kth_values(df, [(col, k)])[0]


def exact_median(df: DataFrame, col: str) -> tuple[float | None, int]:
    """Median of present values (mean of the two middle ones for an even
    count) and the number of present values."""
    return exact_medians(df, [col])[col]


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, int]]:
    """Exact medians of many columns, with the number of present values of each."""
    if not cols:
        return {}
    counts = df.agg(*[F.count(F.when(present(F.col(c), df.schema[c].dataType), 1)) for c in cols]).collect()[0]
    middles = [(c, k) for c, n in zip(cols, counts) for k in ((n + 1) // 2, n // 2 + 1)]
    values = kth_values(df, middles)
    return {c: (None, 0) if n == 0 else ((values[2 * i] + values[2 * i + 1]) / 2.0 if n % 2 == 0 else values[2 * i], n)
            for i, (c, n) in enumerate(zip(cols, counts))}


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 100_000) -> dict:
    """Approximate medians of many columns in one pass (Greenwald-Khanna
    sketch; rank error at most n / accuracy), with present counts."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(present(F.col(c), df.schema[c].dataType), F.col(c).cast("double"))
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"),
                 F.count(v).alias(f"n{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def range_of(df: DataFrame, column: str, parts: int = 64) -> Column:
    """Number of the range, of about equally full ones, that a row's ``column`` lies in.

    Equal values share a range, and ranges rise with the values (nulls lie in the first), so a
    running total can be taken within ranges and over their sums, whatever a single key holds."""
    cuts = df.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 1000)).first()[0]
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))), lambda cut: cut < F.col(column))) if cuts else F.lit(0)
