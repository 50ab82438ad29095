"""Risk parity weights for the small set of funds selected on one date."""

import numpy as np
import pyarrow as pa

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-12


def compute_date_weights(
    returns_table: pa.Table, window: int, shrinkage: float
) -> pa.Table:
    """Compute weights from one date's rows of ``ts_code``, ``age`` (in trading days) and ``pct_chg``."""
    codes = returns_table["ts_code"].combine_chunks().dictionary_encode()
    returns = np.zeros((len(codes.dictionary), window))
    returns[codes.indices.to_numpy(), returns_table["age"].to_numpy()] = returns_table[
        "pct_chg"
    ].to_numpy()
    has_variance = np.ptp(returns, axis=1) > 0
    weights = (
        _solve_equal_risk_weights(returns[has_variance], shrinkage)
        if has_variance.any()
        else np.empty(0)
    )
    return pa.table(
        {
            "trade_date": returns_table["trade_date"].slice(0, len(weights)),
            "ts_code": codes.dictionary.filter(has_variance),
            "weight": weights,
        }
    )


def _solve_equal_risk_weights(returns: np.ndarray, shrinkage: float) -> np.ndarray:
    """Solve the convex formulation of Spinu (2013) with damped Newton steps, in volatility-scaled units."""
    n_funds = len(returns)
    correlation = (1 - shrinkage) * np.atleast_2d(
        np.corrcoef(returns)
    ) + shrinkage * np.eye(n_funds)
    x = np.full(n_funds, np.sqrt(n_funds / correlation.sum()))
    for _ in range(_MAX_ITERATIONS):
        gradient = correlation @ x - 1 / x
        step = np.linalg.solve(correlation + np.diag(1 / x**2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        x -= step / (1 + decrement)
        if decrement < _TOLERANCE:
            weights = x / returns.std(axis=1)
            return weights / weights.sum()
    raise ArithmeticError("the risk parity weights did not converge")
