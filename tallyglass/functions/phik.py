"""Compute the phi-K coefficient from a chi-square statistic.

Phi-K (Baak, Koopman, Snoek and Klous, arXiv:1811.11440) is the correlation that a bivariate normal
distribution, binned into as many rows and columns as the contingency table, would need in order to
show the same dependence. Spark SQL has no normal CDF, so this step runs in NumPy. It processes one
row per column pair, never the raw data.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The normal distribution is binned out to this many standard deviations.
_Z_LIMIT = 5.0
_QUADRATURE_NODES = 48
_CELLS_PER_BAND = 2**13
_RELATIVE_TOLERANCE = 1e-9

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _BivariateNormalGrid:
    """The standard bivariate normal distribution, discretized on a uniform grid.

    It is evaluated a band of rows at a time, so memory does not grow with rows times columns.
    """

    def __init__(self, rows: int, columns: int) -> None:
        self._x = np.linspace(-_Z_LIMIT, _Z_LIMIT, rows + 1)[:, None]
        self._y = np.linspace(-_Z_LIMIT, _Z_LIMIT, columns + 1)[None, :]
        cdf = np.vectorize(lambda edge: math.erfc(-edge / math.sqrt(2)) / 2)
        self._below_x, self._below_y = cdf(self._x), cdf(self._y)
        rows_per_band = max(1, _CELLS_PER_BAND // columns)
        self._bands = [
            slice(start, start + rows_per_band + 1)
            for start in range(0, rows, rows_per_band)
        ]
        self._quadrature = np.polynomial.legendre.leggauss(_QUADRATURE_NODES)
        self._ceiling = sum(
            self._chi_square(band, self._full_excess(band)) for band in self._bands
        )

    def dependence(self, rho: float) -> float:
        """Return the chi-square at correlation ``rho``, normalized by its value at ``rho = 1``."""
        partial_sums = (
            self._chi_square(band, self._excess(band, rho)) for band in self._bands
        )
        return sum(partial_sums) / self._ceiling

    def _full_excess(self, band: slice) -> np.ndarray:
        return (
            np.minimum(self._below_x[band], self._below_y)
            - self._below_x[band] * self._below_y
        )

    def _excess(self, band: slice, rho: float) -> np.ndarray:
        # Plackett's identity gives the joint CDF minus the product of the marginal CDFs
        # as one smooth integral over the angle from 0 to asin(rho).
        product = self._x[band] * self._y
        half_squared_diff = (self._x[band] - self._y) ** 2 / 2
        half_angle = math.asin(rho) / 2
        weighted_sum = np.zeros_like(product)
        for node, weight in zip(*self._quadrature):
            angle = half_angle * (node + 1)
            diff_term = half_squared_diff / math.cos(angle) ** 2
            weighted_sum += weight * np.exp(
                -diff_term - product / (1 + math.sin(angle))
            )
        return weighted_sum * half_angle / (2 * math.pi)

    def _chi_square(self, band: slice, cdf_excess: np.ndarray) -> float:
        residuals = np.diff(np.diff(cdf_excess, axis=0), axis=1)
        expected = np.diff(self._below_x[band], axis=0) * np.diff(self._below_y, axis=1)
        return float(np.sum(residuals**2 / expected))


def solve_phik(chi_square: float, n: int, rows: int, columns: int) -> float:
    """Compute phi-K for a table of ``n`` observations in ``rows`` by ``columns`` non-empty levels."""
    degrees_of_freedom = (rows - 1) * (columns - 1)
    max_chi_square = n * (min(rows, columns) - 1)
    if chi_square <= degrees_of_freedom:
        return 0.0
    if chi_square >= max_chi_square:
        return 1.0
    observed = (chi_square - degrees_of_freedom) / (max_chi_square - degrees_of_freedom)
    grid = _BivariateNormalGrid(*sorted((rows, columns)))
    low, high = 0.0, 1.0
    while high - low > _RELATIVE_TOLERANCE * high:
        mid = (low + high) / 2
        low, high = (mid, high) if grid.dependence(mid) < observed else (low, mid)
    return (low + high) / 2


def phik(chi_square: str, n: str, rows: str, columns: str) -> Column:
    """Apply ``solve_phik`` to the named columns, returning null where chi-square is null."""

    @F.pandas_udf("double")
    def phik_udf(stats: pd.DataFrame) -> pd.Series:
        valid_stats = stats.dropna()
        values = [solve_phik(*row) for row in valid_stats.itertuples(index=False)]
        return pd.Series(values, index=valid_stats.index, dtype="float64").reindex(
            stats.index
        )

    return phik_udf(F.struct(chi_square, n, rows, columns))
