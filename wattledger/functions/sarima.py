"""Per-plant seasonal ARIMA (1,0,0)(0,1,1) model with period 24, fitted in a Python worker."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_PERIOD = 24
_SEASONAL_MA_GRID = np.linspace(0.0, 1.0, 21)
_MAX_AR = 0.99
_FENCE_IQRS = 3.0
# Well above any real plant's output, but small enough to square without overflow.
_MAX_ENERGY = 1e12
_COVERAGE = 0.95
_NORMAL_QUANTILE = 1.96


def forecast_day(history: pa.Table) -> pa.Table:
    """Forecast hours 0 to 23 from a plant's ``energy`` history, indexed by negative ``hour``.

    The model is fitted by conditional least squares: a grid search over the seasonal moving-average
    coefficient, solving for the autoregressive coefficient in closed form at each grid point.
    Missing hours are skipped.
    """
    history = history.sort_by("hour")
    hours = history["hour"].to_numpy()
    levels, residuals = _seasonal_filter(
        hours, _clip_outliers(history["energy"].to_numpy())
    )

    lagged = np.zeros_like(residuals)
    lagged[:, 1:] = residuals[:, :-1] * (np.diff(hours) == 1)
    ar = (residuals * lagged).sum(axis=1) / np.maximum((lagged**2).sum(axis=1), 1e-12)
    ar = ar.clip(-_MAX_AR, _MAX_AR)
    innovations = residuals - ar[:, None] * lagged
    best_idx = (innovations**2).sum(axis=1).argmin()

    decay = ar[best_idx] ** (np.arange(_PERIOD) - hours[-1])
    forecast = np.maximum(levels[best_idx] + decay * residuals[best_idx, -1], 0)
    # Innovations are heavy-tailed, so use the larger of the normal and empirical quantiles.
    errors = np.abs(innovations[best_idx])
    one_step_margin = max(
        _NORMAL_QUANTILE * np.sqrt(np.mean(errors**2)), np.quantile(errors, _COVERAGE)
    )
    margin = one_step_margin * np.sqrt((1 - decay**2) / (1 - ar[best_idx] ** 2))
    return pa.table(
        {
            "plant": pa.repeat(history["plant"][0], _PERIOD),
            "hour": np.arange(_PERIOD, dtype=np.int32),
            "forecast": forecast,
            "lower_bound": np.maximum(forecast - margin, 0),
            "upper_bound": forecast + margin,
        }
    )


def _seasonal_filter(
    hours: np.ndarray, energy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final hour-of-day levels and the residuals for each candidate coefficient.

    Seasonal differencing with one moving-average term is equivalent to exponential smoothing per
    hour of day. Each level is initialised to the mean for that hour.
    """
    day = np.unique(hours // _PERIOD, return_inverse=True)[1]
    hour_of_day = hours % _PERIOD
    values, is_observed = np.zeros((2, day[-1] + 1, _PERIOD))
    values[day, hour_of_day], is_observed[day, hour_of_day] = energy, 1
    counts = is_observed.sum(axis=0)
    means = np.where(
        counts > 0, values.sum(axis=0) / np.maximum(counts, 1), energy.mean()
    )

    gains = 1 - _SEASONAL_MA_GRID[:, None]
    levels = np.tile(means, (len(gains), 1))
    residuals = np.empty((len(gains), *values.shape))
    for day_idx in range(len(values)):
        residuals[:, day_idx] = (values[day_idx] - levels) * is_observed[day_idx]
        levels += gains * residuals[:, day_idx]
    return levels, residuals[:, day, hour_of_day]


def _clip_outliers(energy: np.ndarray) -> np.ndarray:
    """Clip outliers to Tukey's outer fences, unless the interquartile range is zero."""
    energy = np.minimum(energy, _MAX_ENERGY)
    q1, q3 = np.quantile(energy, [0.25, 0.75])
    margin = _FENCE_IQRS * (q3 - q1)
    return energy.clip(q1 - margin, q3 + margin) if margin > 0 else energy
