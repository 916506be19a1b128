"""Forecast next-hour stress with one small GRU network per junction (Cho et al. 2014).

Spark builds the training windows and groups them by junction. Each group has at most one row per hour of
the period, so even the busiest junction is a small task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.stress import (
    LOOK_BACK,
    SMOOTHING,
    smoothed_stress,
    training_windows,
    with_load,
)
from kerbflow.runtime import materialize
from kerbflow.settings import SEED

MIN_HOURS = LOOK_BACK + 2
UNITS = 16
EPOCHS = 15
BATCH_ROWS = 64
LEARNING_RATE = 0.005
BACKTEST_FORECASTS = ("model", "smoothing", "last_hour", "train_mean")

_HOURS_PER_TASK = 4000
_MAX_TASKS = 100_000


def forecast_stress(hourly_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Predict the load of each junction's next active hour. Short series fall back to exponential smoothing."""
    hourly_df = materialize(hourly_df)
    predictions_df = (
        training_windows(with_load(_repartition_for_training(hourly_df)))
        .groupBy("junction_name")
        .applyInPandas(
            lambda pdf: _forecast_junction(pdf, seed),
            "junction_name string, learned double",
        )
    )
    has_min_history = F.col("data_hours") >= MIN_HOURS
    return (
        smoothed_stress(hourly_df)
        .join(predictions_df, "junction_name", "left")
        .select(
            "junction_name",
            F.when(has_min_history, "gru").otherwise("smoothing").alias("method"),
            F.when(has_min_history, F.col("learned"))
            .otherwise(F.col("stress"))
            .alias("predicted_stress_next_h"),
            "historical_mean_stress",
            "historical_peak_stress",
            "total_violations",
            "data_hours",
        )
    )


def backtest_stress(hourly_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the RMSE of the GRU and naive baselines for each junction, holding out the last 20% of its hours.

    Loads are normalized by the peak training hour. Junctions with too few training hours are omitted.
    """
    rmse_fields = ", ".join(
        f"{forecast}_rmse double" for forecast in BACKTEST_FORECASTS
    )
    schema = (
        f"junction_name string, train_hours bigint, test_hours bigint, {rmse_fields}"
    )
    by_junction = _repartition_for_training(materialize(hourly_df)).groupBy(
        "junction_name"
    )
    return by_junction.applyInPandas(lambda pdf: _backtest_junction(pdf, seed), schema)


def _repartition_for_training(hourly_df: DataFrame) -> DataFrame:
    """Repartition by junction into much smaller partitions than Spark would choose, since training is CPU-bound.

    Timestamps are converted to epoch seconds because pandas would receive local times, which repeat when DST ends.
    """
    num_partitions = min(hourly_df.count() // _HOURS_PER_TASK + 1, _MAX_TASKS)
    return hourly_df.withColumn("hour_start", F.unix_seconds("hour_start")).repartition(
        num_partitions, "junction_name"
    )


def _train_network(
    junction: str, histories: np.ndarray, targets: np.ndarray, seed: int
) -> GRUNetwork:
    network = GRUNetwork(np.random.default_rng([seed, zlib.crc32(junction.encode())]))
    network.fit(histories, targets)
    return network


def _backtest_junction(hourly_pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    junction = hourly_pdf["junction_name"].iloc[0]
    counts = hourly_pdf.sort_values("hour_start")["violations"].to_numpy()
    n_train = len(counts) - len(counts) // 5
    if n_train < MIN_HOURS:
        return pd.DataFrame()
    loads = counts / counts[:n_train].max()
    histories = np.lib.stride_tricks.sliding_window_view(loads[:-1], LOOK_BACK)
    network = _train_network(
        junction, histories[: n_train - LOOK_BACK], loads[LOOK_BACK:n_train], seed
    )
    smoothed = (
        pd.Series(loads).ewm(alpha=SMOOTHING, adjust=False).mean().clip(0, 1).to_numpy()
    )
    lag = slice(n_train - 1, -1)
    forecasts = (
        network.predict(histories[n_train - LOOK_BACK :]),
        smoothed[lag],
        loads[lag],
        loads[:n_train].mean(),
    )
    rmse_values = (
        np.sqrt(np.mean((loads[n_train:] - forecast) ** 2)) for forecast in forecasts
    )
    return pd.DataFrame([[junction, n_train, len(counts) - n_train, *rmse_values]])


def _forecast_junction(windows_pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    windows_pdf = windows_pdf.sort_values("hour_start")
    junction = windows_pdf["junction_name"].iloc[0]
    histories = np.stack(windows_pdf["history"])
    targets = windows_pdf["target"].to_numpy()
    network = _train_network(junction, histories, targets, seed)
    latest_window = np.append(histories[-1, 1:], targets[-1])
    return pd.DataFrame(
        {
            "junction_name": [junction],
            "learned": network.predict(latest_window[None, :]),
        }
    )


class GRUNetwork:
    """A single-layer GRU with one input feature and a sigmoid output.

    Arrays hold one example per column. All weight matrices are views of `parameters`, with the bias in the
    last column. The two gate matrices stack the reset, update and candidate weights row-wise.
    """

    _SHAPES = ((3 * UNITS, 2), (3 * UNITS, UNITS + 1), (1, UNITS + 1))

    def __init__(self, rng: np.random.Generator, dtype: type = np.float32) -> None:
        sizes = [rows * columns for rows, columns in self._SHAPES]
        self._random = rng
        self.parameters = (rng.uniform(-1, 1, sum(sizes)) / np.sqrt(UNITS)).astype(
            dtype
        )
        flat_weights = np.split(self.parameters, np.cumsum(sizes)[:-1])
        self._input, self._hidden, self._output = map(
            np.reshape, flat_weights, self._SHAPES
        )

    def predict(self, histories: np.ndarray) -> np.ndarray:
        """Predict the next value for each row of `histories`."""
        return self._forward(self._steps(histories))[0].astype(float)

    def fit(self, histories: np.ndarray, targets: np.ndarray) -> None:
        """Minimize squared error with Adam, initializing the output bias to predict roughly the target mean."""
        target_mean = np.clip(targets.mean(), 0.01, 0.99)
        self._output[0, -1] = np.log(target_mean / (1 - target_mean))
        first_moment, second_moment, step = 0.0, 0.0, 0
        for _ in range(EPOCHS):
            order = self._random.permutation(len(targets))
            for batch in np.split(order, range(BATCH_ROWS, len(order), BATCH_ROWS)):
                gradient = self.gradient(histories[batch], targets[batch])
                step += 1
                first_moment = 0.9 * first_moment + 0.1 * gradient
                second_moment = 0.999 * second_moment + 0.001 * gradient**2
                denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                self.parameters -= (
                    LEARNING_RATE / (1 - 0.9**step) * first_moment / denominator
                )

    def gradient(self, histories: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute the MSE gradient with respect to `parameters` using backpropagation through time."""
        inputs = self._steps(histories)
        output, states, gates, recurrent_terms, candidates = self._forward(inputs)
        reset, update = gates[:, :UNITS], gates[:, UNITS:]
        d_candidate = (1 - update) * (1 - candidates**2)
        d_reset = d_candidate * recurrent_terms * reset * (1 - reset)
        d_update = (states[:-1, :UNITS] - candidates) * update * (1 - update)
        d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=1)

        d_logit = (
            2 / len(targets) * (output - targets) * output * (1 - output)
        ).astype(inputs.dtype)
        d_state = self._output[0, :UNITS, None] * d_logit
        for t in reversed(range(len(inputs))):
            d_hidden_proj[t] *= d_state
            d_candidate[t] *= d_state
            d_state = d_state * update[t] + self._hidden[:, :UNITS].T @ d_hidden_proj[
                t
            ].reshape(3 * UNITS, -1)

        d_gates = d_hidden_proj.reshape(len(inputs), 3 * UNITS, -1)
        d_hidden_weights = (d_gates @ states[:-1].mT).sum(axis=0)
        d_gates[:, 2 * UNITS :] = d_candidate
        return np.concatenate(
            [(d_gates @ inputs.mT).sum(axis=0), d_hidden_weights, states[-1] @ d_logit],
            axis=None,
        )

    def _steps(self, histories: np.ndarray) -> np.ndarray:
        inputs = np.ones((histories.shape[1], 2, len(histories)), self.parameters.dtype)
        inputs[:, 0] = histories.T
        return inputs

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        seq_len, _, batch_size = inputs.shape
        input_proj = self._input @ inputs
        states = np.ones((seq_len + 1, UNITS + 1, batch_size), inputs.dtype)
        states[0, :UNITS] = 0
        gates = np.empty((seq_len, 2 * UNITS, batch_size), inputs.dtype)
        recurrent_terms, candidates = np.empty(
            (2, seq_len, UNITS, batch_size), inputs.dtype
        )
        for t in range(seq_len):
            hidden_proj = self._hidden @ states[t]
            gates[t] = _sigmoid(input_proj[t, : 2 * UNITS] + hidden_proj[: 2 * UNITS])
            recurrent_terms[t] = hidden_proj[2 * UNITS :]
            candidate = np.tanh(
                input_proj[t, 2 * UNITS :] + gates[t, :UNITS] * recurrent_terms[t],
                out=candidates[t],
            )
            states[t + 1, :UNITS] = candidate + gates[t, UNITS:] * (
                states[t, :UNITS] - candidate
            )
        return (
            _sigmoid(self._output @ states[-1])[0],
            states,
            gates,
            recurrent_terms,
            candidates,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
