"""Gaussian naive Bayes from per-class moments; scoring is one projection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_gaussian_nb(train: DataFrame, features: list[str], label: str,
                    var_smoothing: float = 1e-9) -> dict:
    """Per label: prior share, feature means and population variances plus
    ``var_smoothing`` times the largest feature variance over all rows."""
    overall = train.agg(*[F.var_pop(F.col(f).cast("double")).alias(f) for f in features]
                        ).collect()[0]
    eps = var_smoothing * max(float(overall[f] or 0.0) for f in features)
    per = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m_{f}") for f in features],
        *[F.var_pop(F.col(f).cast("double")).alias(f"v_{f}") for f in features]).collect()
    total = sum(r["_n"] for r in per)
    classes = sorted(r[label] for r in per)
    by = {r[label]: r for r in per}
    return {"classes": classes,
            "prior": {c: by[c]["_n"] / total for c in classes},
            "mean": {c: [by[c][f"m_{f}"] for f in features] for c in classes},
            "var": {c: [by[c][f"v_{f}"] + eps for f in features] for c in classes},
            "features": features}


def nb_log_joint(model: dict, c) -> Column:
    expr = F.lit(math.log(model["prior"][c]))
    for f, m, v in zip(model["features"], model["mean"][c], model["var"][c]):
        expr = expr - F.lit(0.5 * math.log(2 * math.pi * v)) - \
            (F.col(f).cast("double") - F.lit(m)) ** 2 / F.lit(2 * v)
    return expr


def predict_nb(model: dict, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (posteriors in sorted label order) and ``prediction``."""
    classes = model["classes"]
    logs = F.array(*[nb_log_joint(model, c) for c in classes])
    out = df.withColumn("_lj", logs).withColumn("_mx", F.array_max("_lj"))
    out = out.withColumn("_e", F.transform("_lj", lambda x: F.exp(x - F.col("_mx"))))
    out = out.withColumn("probability", F.transform(
        "_e", lambda x: x / F.aggregate("_e", F.lit(0.0), lambda a, b: a + b)))
    best = F.array_position("_lj", F.col("_mx"))
    return out.withColumn("prediction", F.element_at(F.array(*[F.lit(c) for c in classes]),
                                                      best.cast("int"))).drop("_lj", "_mx", "_e")
