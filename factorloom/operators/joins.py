"""Joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from factorloom.functions.sql import aggregate, with_columns, select_columns, quoted
from factorloom.operators.key_screen import BlockedBloomFilter
from factorloom.sources.scratch import materialize, collect_to_local_df

MAX_TASK_ROWS_CONF_KEY = "spark.factorloom.taskRows"

_DEFAULT_MAX_TASK_ROWS = 250_000


def task_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key in a single task, which is also the broadcast row threshold."""
    return int(spark.conf.get(MAX_TASK_ROWS_CONF_KEY, str(_DEFAULT_MAX_TASK_ROWS)))


def row_hash_sql(df: DataFrame) -> str:
    """Return SQL that hashes all columns, giving a salt that is deterministic across task retries."""
    return f"xxhash64({', '.join(map(quoted, df.columns))})"


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    how: str = "inner",
    fan_out: int | None = 1,
    sizes: DataFrame | None = None,
    reduce_to: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run an inner, left or anti join where ``left_df`` may be skewed and ``right_df`` may be any size.

    Rows per key in ``left_df`` are counted first, unless ``sizes`` provides each key's ``_size``.
    Keys that would produce too many rows in one task are salted, and only their matching rows in
    ``right_df`` are replicated. ``fan_out`` is the approximate rows per key in ``right_df``, or None
    to compute it. No rows are filtered out to reduce skew. With ``reduce_to``, ``right_df`` is
    first aggregated per key using those expressions, reusing the join's shuffle.
    """

    def aggregate_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        return left.join(
            aggregate(right, on, **reduce_to) if reduce_to else right, on, how
        )

    max_task_rows = task_rows(left_df.sparkSession)
    if fan_out is None:
        fan_out = (
            aggregate(right_df, [key], n="count(*)")
            .selectExpr("nvl(max(n), 1)")
            .first()[0]
        )
    if sizes is None:
        sizes = aggregate(left_df, [key], _size="count(*)")
    salt_counts_df = select_columns(
        sizes, key, _salts=f"ceil(_size / {max(1, max_task_rows // fan_out)})"
    )
    hot_keys_df = materialize(salt_counts_df.filter("_salts > 1"))
    n_hot_keys = hot_keys_df.count()
    if not n_hot_keys:
        return aggregate_and_join(left_df, right_df, [key])

    # With too many hot keys to broadcast, join the materialized table; Spark can split that join's skewed partitions.
    hot_keys_df = broadcast(hot_keys_df) if n_hot_keys <= max_task_rows else hot_keys_df
    salt_expr = f"IF({quoted(key)} IS NULL, {row_hash_sql(left_df)}, pmod({row_hash_sql(left_df)}, nvl(_salts, 1)))"
    salted_df = with_columns(left_df.join(hot_keys_df, key, "left"), _salt=salt_expr)
    replicated_df = with_columns(
        right_df.join(hot_keys_df, key, "left"),
        _salt="explode(sequence(0L, nvl(_salts, 1) - 1))",
    )
    return aggregate_and_join(
        salted_df.drop("_salts"), replicated_df.drop("_salts"), [key, "_salt"]
    ).drop("_salt")


class GroupStats:
    """Per-group statistics, computed once so they can be joined back to each group's rows.

    With an empty ``by``, the single row is attached as a constant. The table is broadcast if the
    caller marks it as ``bounded`` or its row count is small enough; otherwise a shuffle join is used.
    """

    def __init__(
        self, figures: DataFrame, by: Sequence[str], bounded: bool = False
    ) -> None:
        self.by = tuple(by)
        bounded = bounded or not by
        self.rows = collect_to_local_df(figures) if bounded else materialize(figures)
        self._small = bounded or self.n_groups <= task_rows(figures.sparkSession)

    @cached_property
    def n_groups(self) -> int:
        return self.rows.count()

    def attach(self, df: DataFrame) -> DataFrame:
        """Add each row's group statistics, or NULL if there are none. NULL keys form their own group."""
        if not self.by:
            scalar_stats = self.rows.selectExpr("struct(*)").scalar()
            return df.withColumn("_figures", scalar_stats).selectExpr(
                "* EXCEPT (_figures)", "_figures.*"
            )
        return self._join(df, "left")

    def matching(self, df: DataFrame) -> DataFrame:
        """Inner join rows to their group statistics. Most unmatched rows are filtered out before any shuffle."""
        return self._join(df if self._small else self._screen(df).passed(df), "inner")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return rows whose group has no statistics. Most skip the shuffle, at the cost of a second scan."""
        if self._small:
            return self._join(df, "left_anti")
        bloom_filter = self._screen(df)
        return bloom_filter.stopped(df).union(
            self._join(bloom_filter.passed(df), "left_anti")
        )

    def _screen(self, df: DataFrame) -> BlockedBloomFilter:
        """Build a Bloom filter of the group keys, cast to a common type because hashes are type-dependent."""
        common_dtypes = (
            select_columns(df, *self.by)
            .union(select_columns(self.rows, *self.by))
            .dtypes
        )
        key_hash = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in common_dtypes)})"
        return BlockedBloomFilter(
            self.rows, key_hash, self.n_groups, task_rows(df.sparkSession)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._small:
            key_aliases = {name: f"_key{index}" for index, name in enumerate(self.by)}
            join_condition = " AND ".join(
                f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
            )
            stats_df = broadcast(self.rows.withColumnsRenamed(key_aliases))
            return df.join(stats_df, expr(join_condition), how).drop(
                *key_aliases.values()
            )

        group_key_expr = f"struct({', '.join(map(quoted, self.by))})"
        stats_df = with_columns(self.rows, _group=group_key_expr).drop(*self.by)
        return skew_join(
            with_columns(df, _group=group_key_expr), stats_df, "_group", how
        ).drop("_group")
