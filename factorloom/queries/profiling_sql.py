"""DuckDB SQL equivalents of the score and factor profiling queries."""

from collections.abc import Iterable

from factorloom.queries.inputs_sql import FINITE_SCORES, SCORE_PANEL
from factorloom.queries.scoring_sql import FACTOR_TABLE
from factorloom.sources.schemas import BAR_FACTORS


def _quantiles_sql(column: str, percentiles: Iterable[int]) -> str:
    return ", ".join(
        f"quantile_cont({column}, {p / 100}) AS p{p:02d}" for p in percentiles
    )


def _shape_stats_sql(column: str) -> str:
    return ", ".join(
        f"CASE WHEN count({column}) >= {min_count} THEN IF(min({column}) < max({column}), {stat}({column}), 0) END"
        f" AS {stat}"
        for stat, min_count in (("skewness", 3), ("kurtosis", 4))
    )


def normality_sql(scores_sql: str, group_expr: str) -> str:
    """Build SQL for the skewness, kurtosis and K-squared test of finite scores, grouped by ``group_expr``."""
    return f"""
    SELECT key, n_scores, skewness, kurtosis, z1 * z1 + z2 * z2 AS k2, exp(-k2 / 2) AS k2_p
    FROM (
        SELECT *, asinh(y / sqrt(2 / (w - 1))) / sqrt(ln(w) / 2) AS z1,
            (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + u * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
        FROM (
            SELECT *, g1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
                sqrt(2 * (3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
                          / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 1)) - 1 AS w,
                (b2 - 3 * (n - 1) / (n + 1))
                    / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS u,
                6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                    * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS q,
                6 + 8 / q * (2 / q + sqrt(1 + 4 / (q * q))) AS a
            FROM (
                SELECT key, count(*) AS n_scores, {_shape_stats_sql("d")},
                    CASE WHEN count(*) >= 8 AND min(d) < max(d) THEN CAST(count(*) AS DOUBLE) END AS n,
                    avg(d ^ 3) / avg(d ^ 2) ^ 1.5 AS g1, avg(d ^ 4) / avg(d ^ 2) ^ 2 AS b2
                FROM (
                    SELECT {group_expr} AS key, etf_score - avg(etf_score) OVER (PARTITION BY {group_expr}) AS d
                    FROM ({scores_sql})
                ) GROUP BY key
            )
        )
    )"""


_IQR_FENCES = (
    "p25 - 1.5e0 * (p75 - p25) AS lower_fence, p75 + 1.5e0 * (p75 - p25) AS upper_fence"
)

_SCORES_WITH_FENCES = f"""
WITH scores AS (SELECT *, unnest(['all', strftime(trade_date, '%Y-%m')]) AS period FROM ({FINITE_SCORES}))
SELECT * FROM scores
JOIN (SELECT period, {_quantiles_sql("etf_score", (25, 50, 75))}, {_IQR_FENCES} FROM scores GROUP BY period)
USING (period)"""

SCORE_OUTLIER_ROWS = f"""
SELECT ts_code, trade_date, etf_score, IF(etf_score < lower_fence, 'low', 'high') AS side,
       IF(etf_score < lower_fence, lower_fence - etf_score, etf_score - upper_fence) AS excess
FROM ({_SCORES_WITH_FENCES}) WHERE period = 'all' AND etf_score NOT BETWEEN lower_fence AND upper_fence"""

SCORE_BOX_SUMMARY = f"""
SELECT period, count(*) AS n_scores, min(etf_score) FILTER (etf_score >= lower_fence) AS lower_whisker,
       max(p25) AS q1, max(p50) AS median_score, max(p75) AS q3,
       max(etf_score) FILTER (etf_score <= upper_fence) AS upper_whisker,
       count(*) FILTER (etf_score < lower_fence) AS n_below,
       count(*) FILTER (etf_score > upper_fence) AS n_above
FROM ({_SCORES_WITH_FENCES}) GROUP BY period"""

SCORE_DISTRIBUTION_REPORT = f"""
WITH normality AS ({normality_sql(FINITE_SCORES, "'all'")}), outliers AS ({SCORE_OUTLIER_ROWS})
SELECT count(*) AS n_total, count(etf_score) AS n_valid, n_total - n_valid AS n_missing,
       n_missing / nullif(n_total, 0) AS missing_share, avg(etf_score) AS mean_score,
       stddev_samp(etf_score) AS sd_score, min(etf_score) AS min_score, max(etf_score) AS max_score,
       {_quantiles_sql("etf_score", (1, 5, 10, 25, 50, 75, 90, 95, 99))}, {_shape_stats_sql("etf_score")},
       (SELECT k2 FROM normality) AS k2, (SELECT k2_p FROM normality) AS k2_p, {_IQR_FENCES},
       (SELECT count(*) FROM outliers) AS n_outliers,
       (SELECT count(*) FROM outliers) / nullif(n_valid, 0) AS outlier_share
FROM ({SCORE_PANEL})"""

SCORE_NORMALITY_BY_DATE = f"""
SELECT key AS trade_date, * EXCLUDE (key) FROM ({normality_sql(FINITE_SCORES, "trade_date")})"""

SCORE_HISTOGRAM = f"""
WITH scores AS (
    SELECT etf_score AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           IF(lo = hi, 1, CAST(floor(sqrt(count(*) OVER ())) AS INTEGER)) AS b
    FROM ({FINITE_SCORES})
), bins AS (
    SELECT *, CAST(unnest(range(b)) AS INTEGER) AS bin_no FROM (SELECT DISTINCT lo, hi, b FROM scores)
), counts AS (
    SELECT IF(x = hi, b - 1, floor(b * (x - lo) / (hi - lo))) AS filled, count(*) AS n FROM scores GROUP BY 1
)
SELECT bin_no, lo + bin_no * (hi - lo) / b AS lower_edge, lo + (bin_no + 1) * (hi - lo) / b AS upper_edge,
       coalesce(n, 0) AS n_scores
FROM bins LEFT JOIN counts ON filled = bin_no"""

SCORE_DENSITY = f"""
WITH scores AS (
    SELECT etf_score AS x, min(x) OVER () AS lo, max(x) OVER () AS hi,
           stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM ({FINITE_SCORES})
)
SELECT point_no, lo + point_no * (hi - lo) / 199 AS grid_score,
       avg(exp(-pow((lo + point_no * (hi - lo) / 199 - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, CAST(unnest(range(200)) AS INTEGER) AS point_no FROM scores WHERE lo < hi)
GROUP BY point_no, lo, hi"""

SCORE_ECDF = f"""
SELECT etf_score, count(*) AS n_equal,
       CAST(sum(count(*)) OVER (ORDER BY etf_score) AS BIGINT) AS n_at_or_below,
       n_at_or_below / sum(count(*)) OVER () AS share
FROM ({FINITE_SCORES}) GROUP BY etf_score"""

SCORE_HEATMAP = f"""
SELECT ts_code, trade_date, dense_rank() OVER (ORDER BY ts_code) - 1 AS fund_pos,
       dense_rank() OVER (ORDER BY trade_date) - 1 AS date_pos, etf_score AS mean_score
FROM ({FINITE_SCORES})"""

FACTOR_PROFILE = f"WITH factors AS ({FACTOR_TABLE})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS factor, count({name}) AS n_valid, count(*) - n_valid AS n_missing,
           n_missing / nullif(count(*), 0) AS missing_share, avg({name}) AS mean_value,
           stddev_samp({name}) AS sd_value, min({name}) AS min_value, max({name}) AS max_value,
           {_quantiles_sql(name, (1, 25, 50, 75, 99))}, {_shape_stats_sql(name)}
    FROM factors""" for name in BAR_FACTORS)
