"""Compute composite scores: each fund's standardised factors, weighted by their information coefficients (ICs)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from factorloom.functions.sql import with_columns, select_columns, quoted, stack, text
from factorloom.operators.cross_section import zscore_column_name, add_zscores
from factorloom.operators.factors import get_factor_names
from factorloom.operators.ic import join_ic, ic_column, ic_to_wide, add_rolling_ic
from factorloom.settings import IcRule
from factorloom.sources.schemas import KEY_COLUMNS
from factorloom.sources.scratch import materialize


def add_composite_score(
    df: DataFrame, names: Sequence[str], ic_variant: object = ""
) -> DataFrame:
    """Add ``etf_score``, the sum of z-score times IC over the ``n_terms`` factors that have both.

    Weights keep their sign and are not normalised. The score is NULL if there are no terms. Factors
    missing either column are skipped.
    """
    column_pairs = [
        (zscore_column_name(name), ic_column(name, ic_variant)) for name in names
    ]
    terms = [
        f"{quoted(z_col)} * {quoted(ic_col)}"
        for z_col, ic_col in column_pairs
        if {z_col, ic_col} <= set(df.columns)
    ]
    counted_df = with_columns(
        df, n_terms=" + ".join(["0", *(f"int({term} IS NOT NULL)" for term in terms)])
    )
    weighted_sum = " + ".join(["0D", *(f"coalesce({term}, 0D)" for term in terms)])
    return with_columns(counted_df, etf_score=f"IF(n_terms > 0, {weighted_sum}, NULL)")


def score_factors(
    factors: DataFrame, names: Sequence[str] | None = None, rule: IcRule = IcRule()
) -> DataFrame:
    """Add ICs, z-scores and the composite score to a factor table, with one shuffle by fund.

    Factors and ICs are materialized once, and each date's moments are computed from that result.
    """
    names = get_factor_names(factors) if names is None else names
    return add_composite_score(
        add_zscores(materialize(add_rolling_ic(factors, names, rule)), names), names
    )


def score_table(
    factors: DataFrame, ics: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Score every row of a factor table using a stored long-format IC table."""
    names = get_factor_names(factors) if names is None else names
    if names:
        factors = add_zscores(join_ic(factors, ic_to_wide(ics, names)), names, factors)
    return select_columns(
        add_composite_score(factors, names), *KEY_COLUMNS, "etf_score"
    )


def compute_score_attribution(factors: DataFrame, rule: IcRule = IcRule()) -> DataFrame:
    """Return one row per non-NULL factor value, with its z-score, IC and contribution to the score."""
    names = get_factor_names(factors)
    unpivot_exprs = [
        (
            text(name),
            f"{quoted(name)} IS NOT NULL",
            quoted(zscore_column_name(name)),
            quoted(ic_column(name)),
        )
        for name in names
    ]
    terms_df = stack(
        score_factors(factors, names, rule),
        KEY_COLUMNS,
        ["factor", "_known", "z_score", "ts_ic"],
        unpivot_exprs,
    )
    return with_columns(
        terms_df.filter("_known").drop("_known"), contribution="z_score * ts_ic"
    )
