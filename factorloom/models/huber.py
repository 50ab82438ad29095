"""Huber location estimate of each date's scores, which uses every score but bounds the influence of outliers."""

from pyspark.sql import DataFrame

from factorloom.functions.numbers import clip
from factorloom.functions.sql import aggregate, with_columns, double, select_columns
from factorloom.functions.statistics import MAD_TO_SD
from factorloom.operators.calendar import broadcast_join_on_date
from factorloom.operators.cross_section import profile_date_groups
from factorloom.operators.groups import Groups
from factorloom.operators.panel import drop_missing
from factorloom.sources.scratch import materialize, collect_to_local_df

_RESULT_COLUMNS = ("trade_date", "n_scores", "median_score", "mad_scale", "center")
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-11


def huber_center(scores: DataFrame, threshold: float = 1.345) -> DataFrame:
    """Find each date's ``center``, where the MAD-scaled residuals, clipped to ``threshold``, sum to zero.

    The sum is piecewise linear and decreasing in the centre, so Newton's method converges from the
    median in a few passes. All dates are solved together, each with its own bracket for bisection fallback.
    """
    rows = materialize(
        select_columns(drop_missing(scores, ["etf_score"]), "trade_date", "etf_score")
    )
    date_stats = profile_date_groups(rows).apply(rows, _median_and_mad)
    half_width = f"{double(threshold * MAD_TO_SD)} * _mad"
    state = with_columns(
        date_stats,
        mad_scale=f"{MAD_TO_SD}D * _mad",
        center="median_score",
        low=f"median_score - {half_width}",
        high=f"median_score + {half_width}",
        moving="_mad > 0",
    )
    for _ in range(_MAX_ITERATIONS):
        state = collect_to_local_df(state)
        if state.filter("moving").isEmpty():
            return select_columns(state, *_RESULT_COLUMNS)
        state = _newton_step(rows, state, double(threshold))
    raise ArithmeticError("the Huber centre did not converge")


def _median_and_mad(rows: DataFrame, dates: Groups) -> DataFrame:
    return dates.summarize(
        dates.with_quantiles(rows, "etf_score", _median=0.5),
        "abs(etf_score - _median)",
        {"_mad": 0.5},
        n_scores="count(*)",
        median_score="max(_median)",
    )


def _newton_step(rows: DataFrame, state: DataFrame, threshold: str) -> DataFrame:
    unconverged = broadcast_join_on_date(rows, state.filter("moving"), "inner")
    residual_sums = aggregate(
        with_columns(unconverged, u="(etf_score - center) / mad_scale"),
        ["trade_date"],
        pull=f"sum({clip('u', f'-{threshold}', threshold)})",
        n_inside=f"count_if(abs(u) <= {threshold})",
    )
    bracketed = with_columns(
        broadcast_join_on_date(state, residual_sums),
        low="IF(pull > 0, center, low)",
        high="IF(pull < 0, center, high)",
        newton="center + mad_scale * try_divide(pull, n_inside)",
    )
    tolerance = f"{_TOLERANCE} * mad_scale"
    updated = with_columns(
        bracketed,
        target=(
            f"CASE WHEN NOT moving THEN center WHEN abs(newton - center) <= {tolerance}"
            " OR newton > low AND newton < high THEN newton ELSE (low + high) / 2 END"
        ),
    )
    return select_columns(
        updated,
        *_RESULT_COLUMNS[:-1],
        "low",
        "high",
        center="target",
        moving=f"abs(target - center) > {tolerance}",
    )
