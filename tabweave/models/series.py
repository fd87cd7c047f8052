"""Models of one time series: ARIMA with one lag, and trend with weekly and yearly seasons."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ORDERS = ((1, 0, 0), (1, 1, 0), (1, 1, 1))
CHANGES = 10


@dataclass
class Arima:
    """w_t = level + lag * w_(t-1) + e_t + shock * e_(t-1), where w is the series or its steps."""

    order: tuple[int, int, int]
    level: float
    lag: float
    shock: float
    last: tuple[float, float, float]  # last value, last w, last error

    def forecast(self, days: int) -> np.ndarray:
        value, w, error = self.last
        out = np.empty(days)
        for h in range(days):
            w = self.level + self.lag * w + self.shock * error
            error = 0.0
            value = value + w if self.order[1] else w
            out[h] = value
        return out


def fit_arima(y: np.ndarray, order: tuple[int, int, int]) -> Arima:
    """Least conditional sum of squares; steps have no level of their own, so no drift goes on for
    ever.  For a given shock the errors are linear in level and lag, so only the shock is searched."""
    w = np.diff(y) if order[1] else y
    if len(w) < 4:
        raise ValueError(f"{len(y)} values are too few for the order {order}")
    shocks = np.linspace(-0.98, 0.98, 99) if order[2] else np.zeros(1)
    inputs = np.stack([w[1:], w[:-1], np.ones(len(w) - 1)])
    passed = np.zeros((len(shocks), *inputs.shape))
    for t in range(inputs.shape[1]):
        passed[:, :, t] = inputs[:, t] - (shocks[:, None] * passed[:, :, t - 1] if t else 0)
    best = None
    for shock, (now, before, one) in zip(shocks, passed):
        known = np.column_stack([before] if order[1] else [before, one])
        found = np.linalg.lstsq(known, now, rcond=None)[0]
        errors = now - known @ found
        if best is None or errors @ errors < best[0]:
            best = (errors @ errors, shock, found, errors[-1])
    _, shock, found, error = best
    lag = float(np.clip(found[0], -1, 1)) if order[1] else float(found[0])
    return Arima(order, 0.0 if order[1] else float(found[1]), lag, float(shock), (float(y[-1]), float(w[-1]), float(error)))


def _terms(day: np.ndarray, start: int, span: int) -> np.ndarray:
    """``day`` counts from a fixed date, so seasons stand still."""
    part = (day - start) / max(span, 1)
    bends = [np.maximum(part - 0.8 * j / (CHANGES + 1), 0) for j in range(1, CHANGES + 1)]
    seasons = [f(2 * np.pi * k * day / length) for length, count in ((7, 3), (365.25, 3)) for k in range(1, count + 1) for f in (np.sin, np.cos)]
    return np.column_stack([np.ones(len(day)), part, *bends, *seasons])


def forecast_additive(day: np.ndarray, y: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values for the days ``wanted`` by a penalised fit of bending trend and seasons to (day, y)."""
    if len(y) < 14:
        raise ValueError(f"{len(y)} values are too few for trend and seasons")
    start, span = int(day[0]), int(day[-1] - day[0])
    x = _terms(day, start, span)
    held = np.eye(x.shape[1])
    held[[0, 1], [0, 1]] = 1e-9  # level and straight trend are free
    middle = y.mean()
    return _terms(wanted, start, span) @ np.linalg.solve(x.T @ x + held, x.T @ (y - middle)) + middle


# ------------------------------------------------- outside influences ----

LAGS = (0, 1, 7, 8)
BOUND = 0.99
FEWEST_DAYS = 30


def _weights(lag: np.ndarray, week: np.ndarray) -> np.ndarray:
    """Weights of the values at ``LAGS`` in what a day adds to its memory of yesterday and last week."""
    return np.stack([np.ones_like(lag), -lag, -week, lag * week], -1)


def _least_squares(products: np.ndarray, lag: np.ndarray, week: np.ndarray) -> np.ndarray:
    """Least sum of squares for each pair of memories, from the products of all lagged columns."""
    w = _weights(lag, week)
    sums = np.einsum("ki,iajb,kj->kab", w, products, w)
    inner = sums[:, 1:, 1:]
    scale = np.sqrt(np.maximum(np.einsum("kaa->ka", inner), 1e-300))
    even = inner / scale[:, :, None] / scale[:, None, :] + 1e-12 * np.eye(inner.shape[1])
    to_y = sums[:, 1:, 0] / scale
    return sums[:, 0, 0] - np.einsum("ka,ka->k", to_y, np.linalg.solve(even, to_y[:, :, None])[:, :, 0])


def fit_drivers(day: np.ndarray, y: np.ndarray, price: np.ndarray, promo: np.ndarray) -> dict:
    """Demand by price and promotion, with errors that remember the day and the week before.

    ``day`` rises; y or price may be missing (not finite).  For given memories the fit is linear, so only these
    two are searched: first over their whole range, then ever closer around the best places.
    """
    whole = np.full((3, int(day[-1] - day[0]) + 1), np.nan)
    known = np.isfinite(y) & np.isfinite(price)
    whole[:, (day - day[0])[known]] = np.stack([y, price, promo])[:, known]
    t = np.arange(max(LAGS), max(whole.shape[1], max(LAGS)))
    lagged = np.stack([whole[:, t - k] for k in LAGS])  # lag, column, day
    lagged = lagged[:, :, np.isfinite(lagged).all((0, 1))]
    used = lagged.shape[2]
    found = dict.fromkeys(("c", "b_price", "b_promo", "phi", "phi_week", "sse")) | {"n_used": used}
    if used < FEWEST_DAYS:
        return found
    prices, promos = lagged[:, 1], lagged[:, 2]
    by_promo = [prices[promos == p] for p in (0, 1)]
    names = (["b_price"] if any(len(p) and np.ptp(p) for p in by_promo) else []) + (["b_promo"] if np.ptp(promos) else [])
    # around their means, so large levels cost no precision
    middle = lagged.mean((0, 2))
    around = lagged - middle[None, :, None]
    columns = np.stack([around[:, 0], np.ones_like(prices), *[around[:, {"b_price": 1, "b_promo": 2}[n]] for n in names]], 1)
    products = np.einsum("iat,jbt->iajb", columns, columns)
    line = np.linspace(-BOUND, BOUND, 45)
    lag, week = (g.ravel() for g in np.meshgrid(line, line, indexing="ij"))
    errors = _least_squares(products, lag, week).reshape(45, 45)
    edged = np.pad(errors, 1, constant_values=np.inf)
    lows = np.all([errors <= edged[1 + i:46 + i, 1 + j:46 + j] for i in (-1, 0, 1) for j in (-1, 0, 1)], 0).ravel()
    starts = np.flatnonzero(lows)[np.argsort(errors.ravel()[lows])][:8]
    near = np.linspace(-1, 1, 7)
    best = (np.inf, 0.0, 0.0)
    for start in starts:
        a, b, width = lag[start], week[start], line[1] - line[0]
        for _ in range(60):
            tried = [np.clip(g.ravel(), -BOUND, BOUND) for g in np.meshgrid(a + width * near, b + width * near, indexing="ij")]
            sse = _least_squares(products, *tried)
            i = int(sse.argmin())
            inside = max(abs(tried[0][i] - a), abs(tried[1][i] - b)) < 0.9 * width
            a, b = tried[0][i], tried[1][i]
            width *= 0.5 if inside else 1
        best = min(best, (float(sse[i]), float(a), float(b)))
    _, a, b = best
    seen = np.einsum("i,iat->at", _weights(np.array(a), np.array(b)), columns)
    solved = np.linalg.lstsq(seen[1:].T, seen[0], rcond=None)[0]
    slopes = {"b_price": 0.0, "b_promo": 0.0} | dict(zip(names, map(float, solved[1:])))
    rest = seen[0] - solved @ seen[1:]
    level = middle[0] + solved[0] - slopes["b_price"] * middle[1] - slopes["b_promo"] * middle[2]
    return found | slopes | {"c": float(level), "phi": a, "phi_week": b, "sse": float(rest @ rest)}
