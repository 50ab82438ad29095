"""Exact ranks, quantiles and aggregates within groups of any size.

A window partitioned by date sends a whole cross-section to one task, and Spark's exact
``percentile`` holds it in memory. That is the fastest plan for a small group and impossible for a
large one. So ``measure_groups`` counts first. Groups that fit in a task stay whole, and oversized
ones are sliced across the cluster, behind one interface and with the same results.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import (
    FRAME_ENTIRE_PARTITION,
    FRAME_TO_CURRENT_ROW,
    aggregate,
    with_columns,
    double,
    over,
    select_columns,
    quoted,
)
from factorloom.operators.joins import (
    MAX_TASK_ROWS_CONF_KEY,
    GroupStats,
    row_hash_sql,
    task_rows,
)
from factorloom.sources.scratch import materialize, collect_to_local_df

log = logging.getLogger(__name__)

# The average ranks, from 1, that follow from the columns that ``Groups.with_ranks`` adds.
ASCENDING_RANK = "((_below + _upto + 1) / 2)"
DESCENDING_RANK = "(_n - (_below + _upto - 1) / 2)"

# A group that would fit in a task is still oversized if it has this share of all rows, and this many.
_HOT_KEY_FRACTION = 0.1
_MIN_HOT_KEY_ROWS = 10_000

# Many small slices balance the tasks and narrow the search for a quantile. Their number is capped so
# that cut points and slice sizes can always be broadcast; beyond the cap, slices grow instead.
_MIN_SLICE_ROWS = 1_000
_TARGET_SLICES = 512
_MAX_SLICES = 131_072
_SAMPLES_PER_SLICE = 16

_VALUE_ORDER = "_value NULLS LAST"
_CUMULATIVE_RANGE_FRAME = "RANGE UNBOUNDED PRECEDING"

GroupTransform = Callable[[DataFrame, "Groups"], DataFrame]


def profile_groups(rows: DataFrame, by: Sequence[str] = ()) -> "Groups":
    """Count the groups of ``rows`` and choose how to process them.

    The result also serves any frame whose groups are no larger, so measure the cheapest
    superset: the stored table rather than something derived from it.
    """
    by = tuple(by)
    sizes = aggregate(rows, by, _size="count(*)")
    total, smallest, largest = (
        sizes.selectExpr("sum(_size)", "min(_size)", "max(_size)").fillna(0).first()
    )
    per_task, slice_rows = _get_task_and_slice_rows(rows.sparkSession, total)
    whole_rows = min(per_task, max(_MIN_HOT_KEY_ROWS, int(total * _HOT_KEY_FRACTION)))
    if not by or smallest > whole_rows:
        return SlicedGroups(by, slice_rows)
    if largest <= whole_rows:
        return UnslicedGroups(by)
    # Each of these has more than a _MAX_SLICES-th of all rows, which bounds their number.
    oversized = select_columns(
        sizes.filter(f"_size > {whole_rows}"), *by, _oversized="true"
    )
    return MixedGroups(by, slice_rows, GroupStats(oversized, by, bounded=True))


def make_single_group(spark: SparkSession, n_rows: int) -> "Groups":
    """``measure_groups`` for a whole table whose size is known."""
    return SlicedGroups((), _get_task_and_slice_rows(spark, n_rows)[1])


def _get_task_and_slice_rows(spark: SparkSession, total: int) -> tuple[int, int]:
    per_task = max(task_rows(spark), total // _MAX_SLICES)
    if per_task > task_rows(spark):
        log.warning(
            "ranking %d rows takes slices of up to %d rows, more than %s",
            total,
            per_task,
            MAX_TASK_ROWS_CONF_KEY,
        )
    return per_task, min(per_task, max(_MIN_SLICE_ROWS, total // _TARGET_SLICES))


@dataclass(frozen=True)
class Groups(ABC):
    """Operations within the groups ``by``. A ``value`` is a SQL expression; its NULLs are ignored.

    The operations may read their rows several times. Run them through ``apply`` unless the rows
    are a stored table.
    """

    by: tuple[str, ...]

    def refined(self, column: str) -> "Groups":
        """The groups after each row has been stacked under a few values of ``column``."""
        return replace(self, by=(*self.by, column))

    def unique(self, rows: DataFrame, key: str) -> DataFrame:
        """One row per group and ``key``, for rows that were measured with their copies."""
        return rows.dropDuplicates([*self.by, key])

    @abstractmethod
    def apply(self, rows: DataFrame, steps: GroupTransform) -> DataFrame:
        """Run ``steps(rows, groups)``, which treat each group alone, computing ``rows`` only once."""

    @abstractmethod
    def with_aggregates(self, rows: DataFrame, /, **aggregates: str) -> DataFrame:
        """Add aggregates of each row's group. Each must be a single call, such as ``avg(x)``."""

    @abstractmethod
    def with_quantiles(
        self, rows: DataFrame, value: str, /, **quantiles: float
    ) -> DataFrame:
        """Add quantiles of each row's group, interpolated linearly at ``p * (n - 1)``."""

    @abstractmethod
    def with_ranks(self, rows: DataFrame, value: str) -> DataFrame:
        """Add how many of the group's ``_n`` values lie ``_below`` the row's, and ``_upto`` it."""

    @abstractmethod
    def summarize(
        self,
        rows: DataFrame,
        value: str,
        quantiles: Mapping[str, float],
        /,
        **aggregates: str,
    ) -> DataFrame:
        """One row per group, with the given aggregates and then the quantiles of ``value``."""


@dataclass(frozen=True)
class UnslicedGroups(Groups):
    """Every group fits in a task, so any number of operations share one shuffle."""

    def unique(self, rows, key):
        by_key = over(self.by, quoted(key))
        return (
            with_columns(rows, _first=f"row_number() {by_key} = rank() {by_key}")
            .filter("_first")
            .drop("_first")
        )

    def apply(self, rows, steps):
        return steps(rows, self)

    def with_aggregates(self, rows, /, **aggregates):
        return with_columns(
            rows,
            **{name: f"{call} {over(self.by)}" for name, call in aggregates.items()},
        )

    def with_quantiles(self, rows, value, /, **quantiles):
        wanted = ", ".join(map(double, quantiles.values()))
        found = self.with_aggregates(
            rows, _found=f"percentile({value}, array({wanted}))"
        )
        return select_columns(
            found,
            *rows.columns,
            **{name: f"_found[{i}]" for i, name in enumerate(quantiles)},
        )

    def with_ranks(self, rows, value):
        return _add_rank_columns(
            with_columns(rows, _value=value),
            rows.columns,
            _below=f"rank() {over(self.by, _VALUE_ORDER)} - 1L",
            _upto=f"count(_value) {over(self.by, _VALUE_ORDER, _CUMULATIVE_RANGE_FRAME)}",
            _n=f"count(_value) {over(self.by, _VALUE_ORDER, FRAME_ENTIRE_PARTITION)}",
        )

    def summarize(self, rows, value, quantiles, /, **aggregates):
        placed = with_columns(
            with_columns(rows, _value=value),
            _offset=f"row_number() {over(self.by, _VALUE_ORDER)} - 1L",
            _size="1L",
            _n=f"count(_value) {over(self.by, _VALUE_ORDER, FRAME_ENTIRE_PARTITION)}",
        )
        return aggregate(
            placed, self.by, **aggregates, **quantile_aggregates(quantiles)
        )


@dataclass(frozen=True)
class SlicedGroups(Groups):
    """A bounded number of large groups, each cut by value into slices of about ``slice_rows`` rows.

    A rank is the rank within the slice plus the sizes of the slices before it. The cut points
    come from a sample, which affects only the balance of the tasks and never a result. Rows equal
    to a cut point form a slice of their own that needs no sorting, so a value that fills a third
    of the table is spread like any other. Quantiles shuffle only the slices that hold them.
    There are about ``_MAX_SLICES`` cut points at most, however large the input.
    """

    slice_rows: int

    def apply(self, rows, steps):
        return steps(materialize(rows), self)

    def with_aggregates(self, rows, /, **aggregates):
        return self._figures(aggregate(rows, self.by, **aggregates)).attach(rows)

    def with_quantiles(self, rows, value, /, **quantiles):
        return self._figures(self.summarize(rows, value, quantiles)).attach(rows)

    def with_ranks(self, rows, value):
        sliced = self._sliced(with_columns(rows, _value=value))
        slices = GroupStats(self._slices(sliced), [*self.by, "_slice"], bounded=True)
        salt = f"IF(_tied, pmod({row_hash_sql(rows)}, {_MAX_SLICES}), 0)"
        task = [*self.by, "_slice", "_salt"]
        return _add_rank_columns(
            with_columns(slices.attach(sliced), _salt=salt),
            rows.columns,
            _below=f"_offset + IF(_tied, 0, rank() {over(task, _VALUE_ORDER)} - 1)",
            _upto=f"_offset + IF(_tied, _size, count(*) {over(task, _VALUE_ORDER, _CUMULATIVE_RANGE_FRAME)})",
            _n="_n",
        )

    def summarize(self, rows, value, quantiles, /, **aggregates):
        values = select_columns(rows, *self.by, _value=value)
        holds_any = " OR ".join(
            test
            for p in quantiles.values()
            for test in _quantile_neighbour_conditions(p)
        )
        wanted = collect_to_local_df(
            self._slices(self._sliced(values)).filter(f"{holds_any} OR _n = 0")
        )

        # A tie needs no look at its rows. The other wanted slices are fetched by their value ranges.
        bounds = "collect_list(struct(_lowest, _highest, _offset, _n))"
        ranges = aggregate(wanted.filter("NOT _tied"), self.by, _ranges=bounds)
        in_range = (
            self._figures(ranges).attach(values).selectExpr("*", "inline(_ranges)")
        )
        searched = with_columns(
            in_range.filter("_value >= _lowest AND _value <= _highest"),
            _offset=f"_offset + row_number() {over([*self.by, '_offset'], _VALUE_ORDER)} - 1",
            _size="1L",
        )
        ties = with_columns(wanted.filter("_tied"), _value="_lowest")
        placed = searched.unionByName(ties, allowMissingColumns=True)

        found = aggregate(placed, self.by, **quantile_aggregates(quantiles))
        if not aggregates:
            return found
        return self._figures(found).attach(aggregate(rows, self.by, **aggregates))

    def _figures(self, per_group: DataFrame) -> GroupStats:
        return GroupStats(per_group, self.by, bounded=True)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: even between two cut points, odd on one, and -1 for no value."""
        step = min(_SAMPLES_PER_SLICE, self.slice_rows)
        sample = select_columns(rows, *self.by, "_value").sample(
            step / self.slice_rows, seed=0
        )
        every_step = (
            f"filter(sort_array(collect_list(_value)), (v, i) -> (i + 1) % {step} = 0)"
        )
        points = aggregate(sample, self.by, _cuts=f"array_distinct({every_step})")
        cuts = self._figures(points)

        # A binary search counts the cut points below the value. One projection per step keeps it in
        # generated code, which a higher-order function would not.
        longest = max(
            (row[0] for row in cuts.rows.selectExpr("size(_cuts)").collect()), default=0
        )
        search = with_columns(cuts.attach(rows), _passed="0")
        for stride in reversed([2**bit for bit in range(longest.bit_length())]):
            beyond = f"get(_cuts, _passed + {stride - 1}) < _value"
            search = with_columns(
                search, _passed=f"_passed + IF({beyond}, {stride}, 0)"
            )
        number = "2 * _passed + IF(get(_cuts, _passed) = _value, 1, 0)"
        return select_columns(
            search, *rows.columns, _slice=f"IF(_value IS NULL, -1, {number})"
        )

    def _slices(self, sliced: DataFrame) -> DataFrame:
        """One row per slice: its range of values, its ``_size`` and its ``_offset`` in the group."""
        sizes = aggregate(
            sliced,
            [*self.by, "_slice"],
            _size="count(_value)",
            _lowest="min(_value)",
            _highest="max(_value)",
        )
        return with_columns(
            sizes,
            _offset=f"sum(_size) {over(self.by, '_slice', FRAME_TO_CURRENT_ROW)} - _size",
            _n=f"sum(_size) {over(self.by, '_slice', FRAME_ENTIRE_PARTITION)}",
            _tied="_lowest <=> _highest",
        )


@dataclass(frozen=True)
class MixedGroups(Groups):
    """The ``oversized`` groups are sliced and the others stay whole."""

    slice_rows: int
    oversized: GroupStats

    def apply(self, rows, steps):
        stored = materialize(self._flagged(rows), partition_by=["_oversized"])
        # What was measured may have owed its size to copies, or to rows that are now filtered out.
        if stored.filter("_oversized").count() <= min(
            _MIN_HOT_KEY_ROWS, task_rows(rows.sparkSession)
        ):
            return steps(stored.drop("_oversized"), UnslicedGroups(self.by))
        return self._each_part(stored, steps)

    def with_aggregates(self, rows, /, **aggregates):
        return self._each_part(
            self._flagged(rows), lambda r, g: g.with_aggregates(r, **aggregates)
        )

    def with_quantiles(self, rows, value, /, **quantiles):
        return self._each_part(
            self._flagged(rows), lambda r, g: g.with_quantiles(r, value, **quantiles)
        )

    def with_ranks(self, rows, value):
        return self._each_part(self._flagged(rows), lambda r, g: g.with_ranks(r, value))

    def summarize(self, rows, value, quantiles, /, **aggregates):
        return self._each_part(
            self._flagged(rows),
            lambda r, g: g.summarize(r, value, quantiles, **aggregates),
        )

    def _flagged(self, rows: DataFrame) -> DataFrame:
        return with_columns(
            self.oversized.attach(rows), _oversized="_oversized IS NOT NULL"
        )

    def _each_part(self, flagged: DataFrame, steps: GroupTransform) -> DataFrame:
        whole = steps(
            flagged.filter("NOT _oversized").drop("_oversized"), UnslicedGroups(self.by)
        )
        sliced = steps(
            flagged.filter("_oversized").drop("_oversized"),
            SlicedGroups(self.by, self.slice_rows),
        )
        return whole.unionByName(sliced)


def _add_rank_columns(
    valued: DataFrame, keep: Sequence[str], **ranks: str
) -> DataFrame:
    return select_columns(
        valued,
        *keep,
        **{name: f"IF(_value IS NULL, NULL, {sql})" for name, sql in ranks.items()},
    )


def _quantile_neighbour_conditions(p: float) -> list[str]:
    """Whether the ``_size`` places from ``_offset`` on hold the value just below a quantile, and above."""
    places = [f"{side}({double(p)} * (_n - 1))" for side in ("floor", "ceil")]
    return [f"({place} >= _offset AND {place} < _offset + _size)" for place in places]


def quantile_aggregates(quantiles: Mapping[str, float]) -> dict[str, str]:
    """Aggregates that interpolate exactly as Spark's ``percentile`` does.

    They need each ``_value`` with the ``_size`` places that it takes from ``_offset`` on, among ``_n``.
    """
    aggregates = {}
    for name, p in quantiles.items():
        low, high = (
            f"max(IF({holds}, _value, NULL))"
            for holds in _quantile_neighbour_conditions(p)
        )
        place = f"{double(p)} * (max(_n) - 1)"
        between = (
            f"(ceil({place}) - {place}) * {low} + ({place} - floor({place})) * {high}"
        )
        aggregates[name] = f"IF({low} = {high}, {low}, {between})"
    return aggregates
