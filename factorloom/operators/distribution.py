"""Summary statistics and chart data describing the distribution of a column.

Every operator runs on the whole input or per ``by`` group, and ignores NULLs. The exact operators
scan their input several times, so it should be a stored or materialized table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.dates import format_month
from factorloom.functions.sql import (
    aggregate,
    with_columns,
    double,
    select_columns,
    quoted,
    stack,
    text,
)
from factorloom.functions.statistics import (
    normal_quantile,
    omnibus_k2,
    sample_kurtosis,
    sample_skewness,
    is_non_constant,
)
from factorloom.operators.calendar import Calendar
from factorloom.operators.groups import (
    profile_groups,
    make_single_group,
    quantile_aggregates,
)
from factorloom.operators.joins import GroupStats, task_rows
from factorloom.operators.panel import union_batches
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import (
    Materializer,
    materialize,
    materialize_and_aggregate,
)

# Percentiles reported in a distribution profile.
DEFAULT_PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# Beyond this many bandwidths, a Gaussian kernel is smaller than the rounding error of its peak.
_KERNEL_CUTOFF = 9
_GRID_POINTS = 200

_MISSING_VALUE_EXPRS = {
    "n_missing": "n_total - n_valid",
    "missing_share": "try_divide(n_total - n_valid, n_total)",
}


def explode_periods(df: DataFrame) -> DataFrame:
    """Emit each row twice, with ``period`` set to 'all' and to its calendar month."""
    return with_columns(
        df, period=f"explode(array('all', {format_month('trade_date')}))"
    )


def profile_missing_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_total``, ``n_valid``, ``n_missing`` and ``missing_share`` per ``column_name``."""
    count_exprs = {
        f"_valid{index}": f"count({quoted(name)})" for index, name in enumerate(columns)
    }
    counts_df = aggregate(df, by, _total="count(*)", **count_exprs)
    cases = [
        (text(name), "_total", count_col)
        for name, count_col in zip(columns, count_exprs, strict=True)
    ]
    return with_columns(
        stack(counts_df, by, ["column_name", "n_total", "n_valid"], cases),
        **_MISSING_VALUE_EXPRS,
    )


def compute_shape_moments(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute bias-corrected ``skewness`` and excess ``kurtosis``; both are 0 for constant values."""
    return compute_normality_k2(df, column, by).drop("k2", "k2_p")


def compute_normality_k2(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute skewness, kurtosis, the D'Agostino-Pearson statistic ``k2`` and its p-value in one pass."""
    return _add_shape_stats(aggregate(df, by, **_moment_aggregates(column)))


def describe_scores(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = DEFAULT_PERCENTILES,
) -> DataFrame:
    """Compute counts, mean, standard deviation, range, shape, normality and exact percentiles (``p01``, ...)."""
    value_expr = quoted(column)
    summary_df = profile_groups(df, by).summarize(
        df,
        value_expr,
        _name_percentiles(percents),
        n_total="count(*)",
        **_range_aggregates(column) | _moment_aggregates(column),
    )
    return describe_moments(summary_df)


def materialize_with_moments(
    df: DataFrame, column: str, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized input and its counts, range and moments, which charts take as ``figures``."""
    return materialize_and_aggregate(
        df,
        materializer,
        n_total="count(*)",
        **_range_aggregates(column) | _moment_aggregates(column),
    )


def describe_moments(moments_df: DataFrame) -> DataFrame:
    """Add missing-value, shape and normality statistics to the moments from ``materialize_with_moments``."""
    return _add_shape_stats(with_columns(moments_df, **_MISSING_VALUE_EXPRS))


def materialize_with_quantiles(
    ecdf_df: DataFrame,
    column: str,
    materializer: Materializer,
    percents: Sequence[int] = DEFAULT_PERCENTILES,
) -> tuple[DataFrame, DataFrame]:
    """Materialize an ungrouped ECDF and return it with its exact percentiles (``p01``, ...)."""
    indexed_df = with_columns(
        ecdf_df,
        _value=quoted(column),
        _offset="n_at_or_below - n_equal",
        _size="n_equal",
        _n="n_valid",
    )
    quantile_exprs = quantile_aggregates(_name_percentiles(percents))
    return materialize_and_aggregate(
        indexed_df,
        lambda df: materializer(select_columns(df, *ecdf_df.columns)),
        **quantile_exprs,
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one pass, one row per group and ``pct``. The rank error is at most ``n / accuracy``."""
    probabilities_sql = ", ".join(double(percent / 100) for percent in percents)
    estimates_df = aggregate(
        _filter_not_null(df, column),
        by,
        n_valid="count(*)",
        _estimates=f"percentile_approx({quoted(column)}, array({probabilities_sql}), {accuracy})",
    )
    inline_expr = (
        f"inline(arrays_zip(array({', '.join(map(str, percents))}), _estimates))"
    )
    return estimates_df.selectExpr(
        *map(quoted, by), "n_valid", f"{inline_expr} AS (pct, estimate)"
    )


def compute_iqr_fences(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    k: float = 1.5,
    accuracy: int | None = None,
) -> GroupStats:
    """Compute quartiles and outlier fences ``k`` IQRs beyond them; exact unless ``accuracy`` is given."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    valid_df = _filter_not_null(df, column)
    value_expr = quoted(column)
    if accuracy is None:
        quartiles_df = profile_groups(df, by).summarize(valid_df, value_expr, quartiles)
    else:
        approx_expr = (
            f"percentile_approx({value_expr}, array(0.25, 0.5, 0.75), {accuracy})"
        )
        quartiles_df = aggregate(
            valid_df,
            by,
            **{name: f"{approx_expr}[{i}]" for i, name in enumerate(quartiles)},
        )
    return compute_fences_from_quartiles(quartiles_df, by, k)


def compute_fences_from_quartiles(
    quartiles_df: DataFrame, by: Sequence[str] = (), k: float = 1.5
) -> GroupStats:
    """Compute IQR fences from a table that already has ``q1``, ``median`` and ``q3``."""
    margin_expr = f"{double(k)} * (q3 - q1)"
    return GroupStats(
        with_columns(
            quartiles_df,
            lower_fence=f"q1 - {margin_expr}",
            upper_fence=f"q3 + {margin_expr}",
        ),
        by,
    )


def compute_box_summary(
    df: DataFrame, column: str, fences: GroupStats, /, **extra_aggregates: str
) -> DataFrame:
    """Return the fences, the whiskers (most extreme values within them) and counts strictly outside them.

    Any ``extra_aggregates`` are computed in the same pass.
    """
    value_expr = quoted(column)
    summary_df = aggregate(
        fences.attach(_filter_not_null(df, column)),
        fences.by,
        n_valid="count(*)",
        **{
            name: f"max({name})"
            for name in fences.rows.columns
            if name not in fences.by
        },
        lower_whisker=f"min(IF({value_expr} >= lower_fence, {value_expr}, NULL))",
        upper_whisker=f"max(IF({value_expr} <= upper_fence, {value_expr}, NULL))",
        n_below=f"count_if({value_expr} < lower_fence)",
        n_above=f"count_if({value_expr} > upper_fence)",
        **extra_aggregates,
    )
    outlier_count_expr = "n_below + n_above"
    return with_columns(
        summary_df,
        n_outliers=outlier_count_expr,
        outlier_share=f"try_divide({outlier_count_expr}, n_valid)",
    )


def compute_box_summary_and_qq_fit(
    ecdf_df: DataFrame, column: str, fences: GroupStats
) -> DataFrame:
    """Compute the box summary and the ``figures`` for ``compute_qq_normal`` in one pass over a stored ECDF."""
    return compute_box_summary(
        _compute_normal_quantiles(ecdf_df), column, fences, **_qq_fit_aggregates(column)
    )


def find_iqr_outliers(df: DataFrame, column: str, fences: GroupStats) -> DataFrame:
    """Return the rows strictly outside the fences, with their ``side`` and ``excess`` beyond the fence."""
    value_expr = quoted(column)
    outliers_df = fences.attach(df).filter(
        f"{value_expr} < lower_fence OR {value_expr} > upper_fence"
    )
    return select_columns(
        outliers_df,
        *df.columns,
        side=f"IF({value_expr} < lower_fence, 'low', 'high')",
        excess=f"greatest(lower_fence - {value_expr}, {value_expr} - upper_fence)",
    )


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int | None = None
) -> DataFrame:
    """Count values in equal-width bins, ``floor(sqrt(n))`` by default. Empty bins are included."""
    valid_df = _filter_not_null(df, column)
    axes = _ChartAxes(
        aggregate(valid_df, by, **_range_aggregates(column)), column, by, bins=bins
    )
    return axes.histogram(
        select_columns(axes.attach(valid_df), *by, bin_no=axes.bin_no, n_values="1L")
    )


def compute_kde(
    df: DataFrame, column: str, by: Sequence[str] = (), points: int = _GRID_POINTS
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid over the value range.

    Each value contributes only to grid points within the kernel cutoff. Constant groups yield no rows.
    """
    valid_df = _filter_not_null(df, column)
    axes = _ChartAxes(
        aggregate(valid_df, by, **_range_aggregates(column)), column, by, points=points
    )
    exploded_df = with_columns(
        axes.attach(valid_df), point_no=f"explode({axes.points_in_reach})"
    )
    return axes.density(
        select_columns(exploded_df, *by, "point_no", density=axes.kernel)
    )


def compute_histogram_and_kde(
    df: DataFrame, column: str, figures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the ungrouped histogram and KDE in one pass, exploding each value to its grid points and bin."""
    axes = _ChartAxes(figures, column)
    exploded_df = with_columns(
        axes.attach(_filter_not_null(df, column)),
        point_no=f"explode(array_append({axes.points_in_reach}, NULL))",
    )
    binned_df = with_columns(
        exploded_df, bin_no=f"IF(point_no IS NULL, {axes.bin_no}, NULL)"
    )
    totals_df = materialize(
        aggregate(
            binned_df,
            ["bin_no", "point_no"],
            n_values="count(*)",
            density=f"sum({axes.kernel})",
        )
    )
    return axes.histogram(totals_df.filter("bin_no IS NOT NULL")), axes.density(
        totals_df.filter("point_no IS NOT NULL")
    )


def compute_ecdf(
    df: DataFrame, column: str, by: Sequence[str] = (), n_rows: int | None = None
) -> DataFrame:
    """Return one row per distinct value, with the count and ``share`` of values at or below it.

    For ungrouped input, passing ``n_rows`` avoids a row count.
    """
    groups = (
        profile_groups(df, by)
        if by or n_rows is None
        else make_single_group(df.sparkSession, n_rows)
    )
    ranked_df = groups.with_ranks(_filter_not_null(df, column), quoted(column))
    distinct_df = select_columns(
        ranked_df, *by, column, "_below", "_upto", "_n"
    ).distinct()
    return select_columns(
        distinct_df,
        *by,
        column,
        n_equal="_upto - _below",
        n_at_or_below="_upto",
        share="_upto / _n",
        n_valid="_n",
    )


def explode_ecdf(ecdf_df: DataFrame) -> DataFrame:
    """Explode a stored ECDF to one row per 1-based ``place``, splitting long runs of ties across tasks."""
    chunk_size = task_rows(ecdf_df.sparkSession)
    runs_df = with_columns(ecdf_df, _start="n_at_or_below - n_equal + 1")
    long_runs_df = with_columns(
        runs_df.filter(f"n_equal > {chunk_size}"),
        _start=f"explode(sequence(_start, n_at_or_below, {chunk_size}))",
    )
    chunks_df = runs_df.filter(f"n_equal <= {chunk_size}").union(
        long_runs_df.repartition("_start")
    )
    position_expr = (
        f"explode(sequence(_start, least(_start + {chunk_size - 1}, n_at_or_below)))"
    )
    return with_columns(chunks_df, place=position_expr).drop(
        "_start", "n_equal", "n_at_or_below", "share"
    )


def compute_qq_normal(
    ecdf_df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    figures: DataFrame | None = None,
) -> DataFrame:
    """Return each order statistic of a stored ECDF with its normal quantile and least-squares fitted value."""
    points_df = _compute_normal_quantiles(ecdf_df)
    fit_df = select_columns(
        figures or aggregate(points_df, by, **_qq_fit_aggregates(column)),
        *by,
        "_slope",
        "_intercept",
    )
    return select_columns(
        GroupStats(fit_df, by).attach(points_df),
        *by,
        "place",
        column,
        "normal_quantile",
        fitted_value="_intercept + _slope * normal_quantile",
    )


def build_score_heatmap(df: DataFrame, column: str = "etf_score") -> DataFrame:
    """Return the mean of each non-empty fund-by-date cell, with its 0-based index on both sorted axes."""
    valid_df = _filter_not_null(df, column)
    value_expr = quoted(column)
    labels_df = materialize(
        stack(
            valid_df, [], KEY_COLUMNS, [("ts_code", "NULL"), ("NULL", "trade_date")]
        ).distinct()
    )
    codes_df = select_columns(labels_df, "ts_code").dropna()
    fund_axis_df = select_columns(
        profile_groups(codes_df).with_ranks(codes_df, "ts_code"),
        "ts_code",
        fund_pos="_below",
    )
    cells_df = aggregate(
        valid_df,
        KEY_COLUMNS,
        mean_value=f"IF({is_non_constant(value_expr)}, avg({value_expr}), min({value_expr}))",
    )
    indexed_df = Calendar.of(labels_df).number(
        cells_df.join(fund_axis_df, "ts_code", "left")
    )
    return select_columns(
        indexed_df,
        *KEY_COLUMNS,
        "fund_pos",
        date_pos="bigint(day_no)",
        mean_value="mean_value",
    )


class _ChartAxes:
    """Per-group histogram bins and KDE grid, with SQL expressions that map a value onto them."""

    def __init__(
        self,
        stats_df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        bins: int | None = None,
        points: int = _GRID_POINTS,
    ) -> None:
        scales_df = select_columns(
            stats_df,
            *by,
            _n="n_valid",
            _lo="min_value",
            _hi="max_value",
            _bins=f"IF(min_value < max_value, {bins or 'int(floor(sqrt(n_valid)))'}, 1)",
            _step=f"(max_value - min_value) / {points - 1}",
            _h="sd_value * pow(n_valid, -0.2D)",
        )
        self._scales = GroupStats(scales_df, by)
        self._by = by
        self._points = points
        self._value = quoted(column)

    def attach(self, df: DataFrame) -> DataFrame:
        return self._scales.attach(df)

    @property
    def bin_no(self) -> str:
        return f"int(least(nvl(floor(try_divide(_bins * ({self._value} - _lo), _hi - _lo)), 0), _bins - 1))"

    @property
    def points_in_reach(self) -> str:
        first_point = (
            f"greatest(floor(({self._value} - _lo - {_KERNEL_CUTOFF} * _h) / _step), 0)"
        )
        last_point = f"least(ceil(({self._value} - _lo + {_KERNEL_CUTOFF} * _h) / _step), {self._points - 1})"
        return f"IF(_step > 0 AND _h > 0, sequence(int({first_point}), int({last_point})), array())"

    @property
    def kernel(self) -> str:
        distance = f"try_divide(_lo + point_no * _step - {self._value}, _h)"
        return f"try_divide(exp(-0.5D * {distance} * {distance}), _n * _h * {double(math.sqrt(2 * math.pi))})"

    def histogram(self, partial_counts_df: DataFrame) -> DataFrame:
        """Sum ``n_values`` by ``bin_no``, including empty bins."""
        edges_df = select_columns(
            with_columns(
                self._scales.rows.filter("_lo IS NOT NULL"),
                bin_no="explode(sequence(0, _bins - 1))",
            ),
            *self._by,
            "bin_no",
            n_values="0L",
            lower_edge="_lo + bin_no * (_hi - _lo) / _bins",
            upper_edge="_lo + (bin_no + 1) * (_hi - _lo) / _bins",
        )
        aggregates = {
            "lower_edge": "max(lower_edge)",
            "upper_edge": "max(upper_edge)",
            "n_values": "sum(n_values)",
        }
        return aggregate(
            union_batches(partial_counts_df, edges_df),
            [*self._by, "bin_no"],
            **aggregates,
        )

    def density(self, partial_densities_df: DataFrame) -> DataFrame:
        """Sum ``density`` by ``point_no``, including grid points with no contributions."""
        non_constant_df = self._scales.rows.filter("_step > 0 AND _h > 0")
        points_df = with_columns(
            non_constant_df, point_no=f"explode(sequence(0, {self._points - 1}))"
        )
        grid_df = select_columns(
            points_df,
            *self._by,
            "point_no",
            density="0D",
            grid_value="_lo + point_no * _step",
        )
        aggregates = {"grid_value": "max(grid_value)", "density": "sum(density)"}
        return aggregate(
            union_batches(partial_densities_df, grid_df),
            [*self._by, "point_no"],
            **aggregates,
        )


def _name_percentiles(percents: Sequence[int]) -> dict[str, float]:
    return {f"p{percent:02d}": percent / 100 for percent in percents}


def _filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(f"{quoted(column)} IS NOT NULL")


def _compute_normal_quantiles(ecdf_df: DataFrame) -> DataFrame:
    """Compute normal quantiles, using Filliben's (1975) order statistic medians as plotting positions."""
    max_position = "pow(0.5D, 1 / n_valid)"
    plotting_position = (
        f"CASE place WHEN n_valid THEN {max_position} WHEN 1 THEN 1 - {max_position}"
        " ELSE (place - 0.3175D) / (n_valid + 0.365D) END"
    )
    return with_columns(
        with_columns(explode_ecdf(ecdf_df), _p=plotting_position),
        normal_quantile=normal_quantile("_p"),
    )


def _qq_fit_aggregates(column: str) -> dict[str, str]:
    regression_args = f"{quoted(column)}, normal_quantile"
    return {
        "_slope": f"regr_slope({regression_args})",
        "_intercept": f"regr_intercept({regression_args})",
    }


def _range_aggregates(column: str) -> dict[str, str]:
    agg_funcs = {
        "n_valid": "count",
        "mean_value": "avg",
        "sd_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    return {name: f"{func}({quoted(column)})" for name, func in agg_funcs.items()}


def _moment_aggregates(column: str) -> dict[str, str]:
    value_expr = quoted(column)
    return {
        "n_valid": f"count({value_expr})",
        "_g1": f"IF({is_non_constant(value_expr)}, skewness({value_expr}), NULL)",
        "_g2": f"IF({is_non_constant(value_expr)}, kurtosis({value_expr}), NULL)",
    }


def _add_shape_stats(moments_df: DataFrame) -> DataFrame:
    stats_df = with_columns(
        moments_df,
        skewness=f"IF(_g1 IS NULL AND n_valid >= 3, 0D, {sample_skewness('n_valid', '_g1')})",
        kurtosis=f"IF(_g2 IS NULL AND n_valid >= 4, 0D, {sample_kurtosis('n_valid', '_g2')})",
        k2=omnibus_k2("n_valid", "_g1", "_g2"),
    )
    return with_columns(stats_df, k2_p="exp(-k2 / 2)").drop("_g1", "_g2")
