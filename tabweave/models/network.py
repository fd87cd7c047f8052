"""Data-parallel feed-forward regression network (ReLU, dropout, Adam).

Each epoch broadcasts the current weights; every partition runs mini-batch
Adam steps over its own rows (they never leave their task) and returns its
updated weights with its row count; the driver averages them.  Scoring is an
Arrow-batched forward pass.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def init_weights(sizes: list[int], seed: int) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = 1.0 / np.sqrt(a)
        params.append(rng.uniform(-bound, bound, size=(a, b)))
        params.append(rng.uniform(-bound, bound, size=(b,)))
    return params


def forward(params: list[np.ndarray], x: np.ndarray, rng=None, dropout: float = 0.0):
    acts, masks, h = [x], [], x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(z, 0.0)
            if rng is not None and dropout > 0:
                m = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
                h = h * m
                masks.append(m)
            else:
                masks.append(None)
            acts.append(h)
        else:
            h = z
    return h[:, 0], acts, masks


def local_epoch(params, x, y, lr, batch, dropout, seed):
    rng = np.random.default_rng(seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps, t = 0.9, 0.999, 1e-8, 0
    order = rng.permutation(len(y))
    n_layers = len(params) // 2
    for start in range(0, len(order), batch):
        idx = order[start:start + batch]
        xb, yb = x[idx], y[idx]
        out, acts, masks = forward(params, xb, rng, dropout)
        grad_out = (2.0 / len(idx)) * (out - yb)[:, None]
        grads = [None] * len(params)
        g = grad_out
        for i in reversed(range(n_layers)):
            grads[2 * i] = acts[i].T @ g
            grads[2 * i + 1] = g.sum(axis=0)
            if i > 0:
                g = g @ params[2 * i].T
                g = g * (acts[i] > 0)
                if masks[i - 1] is not None:
                    g = g * (masks[i - 1] != 0) * (1.0 / (1.0 - dropout))
        t += 1
        for j, gr in enumerate(grads):
            m[j] = b1 * m[j] + (1 - b1) * gr
            v[j] = b2 * v[j] + (1 - b2) * gr * gr
            mh = m[j] / (1 - b1 ** t)
            vh = v[j] / (1 - b2 ** t)
            params[j] = params[j] - lr * mh / (np.sqrt(vh) + eps)
    return params


ROWS_PER_WORKER = 50_000


def train_regressor(df: DataFrame, features: list[str], label: str, hidden=(64, 32),
                    lr: float = 1e-3, epochs: int = 10, batch: int = 64, dropout: float = 0.2,
                    seed: int = 42, partitions: int | None = None) -> list[np.ndarray]:
    """Train by local Adam epochs per partition with weight averaging.

    The label is standardised for training (the output layer is rescaled
    afterwards).  One worker partition per ``ROWS_PER_WORKER`` rows keeps
    enough local steps per epoch for averaging to make progress."""
    spark = df.sparkSession
    st = df.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("m"),
                F.stddev_pop(label).alias("s")).collect()[0]
    y_mean, y_std = float(st["m"]), float(st["s"] or 1.0) or 1.0
    parts = partitions or max(1, math.ceil(st["n"] / ROWS_PER_WORKER))
    data = df.select(*[F.col(f).cast("double") for f in features],
                     ((F.col(label).cast("double") - y_mean) / y_std).alias("_y")).repartition(
        parts, F.xxhash64(*features)).persist()
    params = init_weights([len(features), *hidden, 1], seed)
    shapes = [p.shape for p in params]
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast([p.copy() for p in params])

        def run(batches, bc=bc, epoch=epoch):
            from pyspark import TaskContext
            frames = list(batches)
            if not frames:
                return
            pdf = pd.concat(frames)
            if len(pdf) == 0:
                return
            x = pdf[features].to_numpy(dtype=float)
            y = pdf["_y"].to_numpy(dtype=float)
            pid = TaskContext.get().partitionId()
            local = local_epoch([p.copy() for p in bc.value], x, y, lr, batch, dropout,
                                seed * 1000 + epoch * 97 + pid)
            flat = np.concatenate([p.ravel() for p in local])
            yield pd.DataFrame({"n": [len(y)], "w": [flat.tolist()]})

        res = data.mapInPandas(run, "n long, w array<double>").collect()
        total = sum(r["n"] for r in res)
        avg = sum(np.array(r["w"]) * r["n"] for r in res) / total
        params, pos = [], 0
        for shp in shapes:
            size = int(np.prod(shp))
            params.append(avg[pos:pos + size].reshape(shp))
            pos += size
        bc.unpersist()
    data.unpersist()
    params[-2] = params[-2] * y_std
    params[-1] = params[-1] * y_std + y_mean
    return params


def predict_regressor(df: DataFrame, params: list[np.ndarray], features: list[str],
                      keep: list[str]) -> DataFrame:
    """Adds ``prediction`` by an Arrow-batched forward pass (no dropout)."""
    bc = df.sparkSession.sparkContext.broadcast(params)
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep) + \
        ", prediction double"

    def score(batches):
        for pdf in batches:
            out, _, _ = forward(bc.value, pdf[features].to_numpy(dtype=float))
            res = pdf[keep].copy()
            res["prediction"] = out
            yield res
    return df.select(*keep, *features).mapInPandas(score, schema)
