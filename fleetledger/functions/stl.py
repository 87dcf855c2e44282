"""Additive seasonal-trend decomposition using LOESS (STL; Cleveland et al., 1990), for use inside Spark tasks."""

from dataclasses import dataclass

import numpy as np


def _loess(values: np.ndarray, window: int, overhang: int = 0) -> np.ndarray:
    """Smooth with tricube-weighted local linear regression, extrapolating ``overhang`` points beyond each end."""
    positions = np.arange(-overhang, len(values) + overhang)[:, None]
    neighbours = np.clip(positions - window // 2, 0, len(values) - window) + np.arange(
        window
    )
    offsets = neighbours - positions
    weights = (
        1 - (np.abs(offsets) / np.abs(offsets).max(axis=1, keepdims=True)) ** 3
    ) ** 3
    s0, s1, s2 = (
        (weights * offsets**power).sum(axis=1, keepdims=True) for power in range(3)
    )
    return (
        weights * (s2 - s1 * offsets) / (s0 * s2 - s1**2) * values[neighbours]
    ).sum(axis=1)


@dataclass(frozen=True)
class Stl:
    """STL decomposition without robustness iterations. The default period and window lengths suit hourly data."""

    period: int = 24
    seasonal_window: int = 13
    trend_window: int = 49
    low_pass_window: int = 25
    passes: int = 5

    @property
    def min_length(self) -> int:
        """Minimum series length at which every cycle-subseries is longer than the seasonal window."""
        return (self.seasonal_window + 1) * self.period

    @property
    def reach(self) -> int:
        """Upper bound on the distance at which a value or a series boundary can affect a residual."""
        return self.passes * (
            (self.seasonal_window + 2) * self.period
            + self.low_pass_window
            + self.trend_window
        )

    def residuals(self, values: np.ndarray) -> np.ndarray:
        """Return the series with its trend and seasonal components removed."""
        period_kernel = np.full(self.period, 1 / self.period)
        low_pass_kernel = np.convolve(
            np.convolve(period_kernel, period_kernel), np.full(3, 1 / 3)
        )
        trend = seasonal = np.zeros(len(values))
        for _ in range(self.passes):
            detrended = values - trend
            cycles = np.empty(len(values) + 2 * self.period)
            for phase in range(self.period):
                cycles[phase :: self.period] = _loess(
                    detrended[phase :: self.period], self.seasonal_window, overhang=1
                )
            low_pass = _loess(
                np.convolve(cycles, low_pass_kernel, mode="valid"), self.low_pass_window
            )
            seasonal = cycles[self.period : -self.period] - low_pass
            trend = _loess(values - seasonal, self.trend_window)
        return values - trend - seasonal
