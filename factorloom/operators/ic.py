"""Rolling information coefficients (ICs), which measure how well a factor predicts a fund's next return.

An IC here is a time-series Pearson correlation within a fund, not a cross-sectional one within a date.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructType

from factorloom.functions.sql import aggregate, quoted, stack, text
from factorloom.kernels.rolling_correlation import CorrelationSpec, append_correlations
from factorloom.operators.factors import get_factor_names, add_next_return
from factorloom.operators.panel import join_panels, fill_missing_cases
from factorloom.settings import IcRule
from factorloom.sources.schemas import KEY_COLUMNS


def ic_column(factor: str, variant: object = "") -> str:
    """Return the name of a factor's IC column in a wide table."""
    return f"{factor}_ic{variant}"


def add_rolling_ic(
    factors_df: DataFrame,
    factor_names: Sequence[str] | None = None,
    config: IcRule = IcRule(),
) -> DataFrame:
    """Add an IC column per factor. The IC is NULL if there are too few pairs or either series is constant."""
    return add_rolling_ic_variants(
        factors_df,
        get_factor_names(factors_df) if factor_names is None else factor_names,
        {"": config},
    )


def add_rolling_ic_variants(
    factors_df: DataFrame,
    factor_names: Sequence[str],
    configs: Mapping[object, IcRule],
    pairs: bool = False,
) -> DataFrame:
    """Add IC columns for several named configs in one pass, optionally with ``<IC column>_pairs`` counts.

    Spark eliminates the shuffle and sort when the input comes directly from a per-fund time-series window.
    """
    labelled_df = add_next_return(factors_df)
    # mapInArrow can't handle column names containing dots, so alias the factors by position.
    aliases = {name: f"_factor{index}" for index, name in enumerate(factor_names)}
    sorted_df = (
        labelled_df.withColumnsRenamed(aliases)
        .repartition("ts_code")
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    specs = []
    schema = StructType(list(sorted_df.schema))
    for name, (variant, config) in product(factor_names, configs.items()):
        ic_col = ic_column(name, variant)
        pairs_col = f"{ic_col}_pairs" if pairs else None
        specs.append(
            CorrelationSpec(
                aliases[name],
                config.window,
                config.min_pairs,
                config.lag,
                ic_col,
                pairs_col,
            )
        )
        schema.add(ic_col, DoubleType())
        if pairs_col:
            schema.add(pairs_col, LongType())
    ic_df = sorted_df.mapInArrow(partial(append_correlations, requests=specs), schema)
    return ic_df.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def ic_to_long(wide_df: DataFrame, factor_names: Sequence[str]) -> DataFrame:
    """Unpivot to one row per fund, date and factor, dropping NULL ICs."""
    cases = [(text(name), quoted(ic_column(name))) for name in factor_names]
    return stack(wide_df, KEY_COLUMNS, ["factor", "ts_ic"], cases).filter(
        "ts_ic IS NOT NULL"
    )


def ic_to_wide(long_df: DataFrame, factor_names: Sequence[str]) -> DataFrame:
    """Pivot to one IC column per factor, averaging duplicates of the same fund, date and factor."""
    pivot_exprs = {
        ic_column(name): f"avg(IF(factor = {text(name)}, ts_ic, NULL))"
        for name in factor_names
    }
    return aggregate(long_df, KEY_COLUMNS, **pivot_exprs)


def join_ic(factors_df: DataFrame, wide_ic_df: DataFrame) -> DataFrame:
    """Left join stored ICs to the factor table, keeping rows that have no IC."""
    return join_panels(factors_df, wide_ic_df, "left")


def build_ic_table(factors_df: DataFrame, config: IcRule = IcRule()) -> DataFrame:
    """Build the long-format IC table for every factor in a factor table."""
    factor_names = get_factor_names(factors_df)
    return ic_to_long(add_rolling_ic(factors_df, factor_names, config), factor_names)


def build_ic_table_with_pair_counts(
    factors_df: DataFrame, config: IcRule = IcRule()
) -> DataFrame:
    """Like ``build_ic_table``, but also return ``n_pairs``, the sample size of each IC."""
    factor_names = get_factor_names(factors_df)
    wide_df = add_rolling_ic_variants(
        factors_df, factor_names, {"": config}, pairs=True
    )
    cases = [
        (text(name), quoted(f"{ic_column(name)}_pairs"), quoted(ic_column(name)))
        for name in factor_names
    ]
    return stack(wide_df, KEY_COLUMNS, ["factor", "n_pairs", "ts_ic"], cases).filter(
        "ts_ic IS NOT NULL"
    )


def sweep_ic_windows(
    factors_df: DataFrame, windows: Sequence[int], config: IcRule = IcRule()
) -> DataFrame:
    """Summarize each factor's ICs for several window lengths."""
    factor_names = get_factor_names(factors_df)
    wide_df = add_rolling_ic_variants(
        factors_df, factor_names, {w: replace(config, window=w) for w in windows}
    )
    cases = list(product(factor_names, windows))
    long_df = stack(
        wide_df,
        ["ts_code"],
        ["_case", "ic"],
        enumerate(quoted(ic_column(*case)) for case in cases),
    )
    summary_df = aggregate(
        long_df.filter("ic IS NOT NULL"),
        ["_case"],
        n_ics="count(*)",
        n_funds="count(DISTINCT ts_code)",
        mean_ic="avg(ic)",
        sd_ic="stddev_samp(ic)",
        mean_abs_ic="avg(abs(ic))",
    )
    return fill_missing_cases(
        summary_df,
        cases,
        {"factor": "string", "window_rows": "int"},
        ["n_ics", "n_funds"],
    )
