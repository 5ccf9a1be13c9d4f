"""Naive pure-Python reference implementations of the library's window and array computations."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from statistics import fmean

from tests.helpers import read_input

Values = Sequence[float | None]


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def ema(values: Values, span: int, alpha: float | None = None) -> list[float | None]:
    result, warmup_values, average = [], [], None
    for value in values:
        if value is None:
            warmup_values, average = [], None
        elif average is None:
            warmup_values.append(value)
            average = fmean(warmup_values) if len(warmup_values) == span else None
        else:
            average += (alpha or 2 / (span + 1)) * (value - average)
        result.append(average)
    return result


def reference_fill_gaps(values: Values) -> list[float | None]:
    non_null_indices = [n for n, value in enumerate(values) if value is not None]
    if not non_null_indices:
        return list(values)
    result = []
    for n in range(len(values)):
        prev_idx = max(
            (k for k in non_null_indices if k <= n), default=non_null_indices[0]
        )
        next_idx = min(
            (k for k in non_null_indices if k >= n), default=non_null_indices[-1]
        )
        weight = 0 if prev_idx == next_idx else (n - prev_idx) / (next_idx - prev_idx)
        result.append(values[prev_idx] + (values[next_idx] - values[prev_idx]) * weight)
    return result


def rmse(actual: Sequence[float], predicted: Sequence[float]) -> float:
    return math.sqrt(
        fmean((a - p) ** 2 for a, p in zip(actual, predicted, strict=True))
    )


def load_index_series(data_dir: str) -> dict[int, dict[date, float | None]]:
    """Load each index series as a mapping from date to level, in date order."""
    series = defaultdict(dict)
    for row in read_input(data_dir, "index_levels").sort_by("trade_date").to_pylist():
        level = row["index_level"]
        series[row["index_id"]][row["trade_date"]] = level if is_finite(level) else None
    return dict(series)


def reference_network_inputs(
    series: dict[date, float | None],
) -> list[tuple[date, float, list[float]]]:
    """Return the date, level and network inputs for each row where none are missing."""
    p, rows = list(series.values()), []
    for n, day in enumerate(series):
        if n >= 5 and None not in (p[n], p[n - 2], p[n - 5]) and p[n - 1]:
            rows.append(
                (day, p[n], [p[n] / p[n - 1] - 1, p[n - 1], p[n - 2], p[n - 5]])
            )
    return rows


def is_valid_network(network: dict) -> bool:
    h = network["hidden_size"]
    sizes = dict(w_input=16 * h, w_hidden=4 * h * h, gate_bias=4 * h, w_output=h)
    for name, size in (sizes | dict(scale_means=5, scale_sds=5)).items():
        if len(network[name] or ()) != size or not all(map(is_finite, network[name])):
            return False
    return is_finite(network["output_bias"]) and min(network["scale_sds"]) > 0


def load_valid_networks(data_dir: str) -> dict[int, dict]:
    networks = read_input(data_dir, "saved_networks").to_pylist()
    return {
        network["index_id"]: network
        for network in networks
        if is_valid_network(network)
    }


def lstm(network: dict, sequence: Sequence[Sequence[float]]) -> float:
    """Run an LSTM forward pass with scalar arithmetic and return the forecast in index points."""
    size = network["hidden_size"]
    means = network["scale_means"]
    sds = network["scale_sds"]

    def dot(name: str, row: int, vector: list[float]) -> float:
        weights = network[name][row * len(vector) : (row + 1) * len(vector)]
        return sum(w * v for w, v in zip(weights, vector))

    def sigmoid(z: float) -> float:
        return 1 / (1 + math.exp(min(-z, 700)))

    h, c = [0.0] * size, [0.0] * size
    for inputs in sequence:
        x = [(value - mean) / sd for value, mean, sd in zip(inputs, means, sds)]
        z = [
            dot("w_input", r, x) + dot("w_hidden", r, h) + b
            for r, b in enumerate(network["gate_bias"])
        ]
        i, f, g, o = (z[n * size : (n + 1) * size] for n in range(4))
        c = [
            sigmoid(f[n]) * c[n] + sigmoid(i[n]) * math.tanh(g[n]) for n in range(size)
        ]
        h = [sigmoid(o[n]) * math.tanh(c[n]) for n in range(size)]
    return (dot("w_output", 0, h) + network["output_bias"]) * sds[4] + means[4]


def roll_forward(network: dict, levels: Values, horizon: int) -> list[float | None]:
    levels = list(levels)
    for _ in range(horizon):
        rows = (
            reference_network_inputs(dict(enumerate(levels[-15:])))
            if all(levels[-15:])
            else []
        )
        levels.append(
            lstm(network, [inputs for *_, inputs in rows]) if len(rows) == 10 else None
        )
    return levels[-horizon:]
