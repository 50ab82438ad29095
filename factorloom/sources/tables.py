"""Keyed, date-partitioned Parquet tables that support overwrite, append and upsert."""

import dataclasses
import datetime as dt
import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from enum import Enum
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from factorloom.functions.sql import day, with_columns, select_columns
from factorloom.sources.folders import Folder
from factorloom.sources.journal import BatchJournal
from factorloom.sources.parquet import (
    read_folders,
    read_table,
    append_to_table,
    overwrite_table,
)
from factorloom.sources.schemas import KEY_COLUMNS, Schema, cast_to_schema

log = logging.getLogger(__name__)

_APPLIED = "applied"
_EMPTIED_MARKER = "_emptied"
_CONFIG_MARKER_PREFIX = "_rule_"

# A partition is compacted once its file count exceeds the target for its size by more than this.
_MAX_EXTRA_FILES = 8
_TARGET_FILE_BYTES = 4 * 2**20

Result = TypeVar("Result")


class Period(Enum):
    """The time span of one partition. The value is the name of the partition column."""

    DAY = "trade_day"
    MONTH = "trade_month"

    def of(self, date_expr: str) -> str:
        """Return the SQL expression for a date's partition value. Null or invalid dates map to partition 0."""
        month_expr = f"year({date_expr}) * 100 + month({date_expr})"
        return f"coalesce({month_expr if self is Period.MONTH else f'({month_expr}) * 100 + day({date_expr})'}, 0)"

    def holding(self, date: dt.date) -> int:
        """Return the partition value for a Python date."""
        year_month = date.year * 100 + date.month
        return year_month if self is Period.MONTH else year_month * 100 + date.day


class LoadResult(NamedTuple):
    """The rows written by a load, including their ``action`` column, and the row count."""

    rows: DataFrame
    n_rows: int


@dataclasses.dataclass(frozen=True)
class Table:
    """A single-writer table. ``date`` is the SQL expression for the date to partition by; a table
    without dates hashes its keys into ``buckets`` instead. ``followers`` names the downstream tables
    in the same parent folder that are updated incrementally from its loads.

    Every write first shuffles by the partition column, so the file count scales with data size rather
    than task count. Spark's file commit isn't atomic, so ``load`` and ``upsert`` go through a journal
    inside the table's folder, and the next writer completes any interrupted operation.
    """

    folder: Folder
    schema: Schema
    keys: Sequence[str] = KEY_COLUMNS
    period: Period = Period.DAY
    date: str = "trade_date"
    buckets: int = 0
    followers: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table contains any rows."""
        return bool(self._partitions_in(self.folder))

    def read(
        self, since: dt.date | None = None, before: dt.date | None = None
    ) -> DataFrame:
        """Read the table, optionally within a date range. The result is empty if the table doesn't exist yet."""
        min_partition = self.period.holding(since) if since else -math.inf
        max_partition = self.period.holding(before) if before else math.inf
        df = self._read_partitions(
            {
                p
                for p in self._partitions_in(self.folder)
                if min_partition <= p <= max_partition
            }
        )
        if since:
            df = df.filter(f"{self.date} >= {day(since)}")
        return df.filter(f"{self.date} < {day(before)}") if before else df

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` fall into."""
        return self._read_partitions(self._stored_partitions_of(df))

    def read_newest(self) -> DataFrame:
        """Read the latest partition, which contains the table's latest date."""
        return self._read_partitions(sorted(self._partitions_in(self.folder))[-1:])

    def with_schema(self, schema: Schema) -> "Table":
        """Return this table with a different schema, such as one with user-defined factors."""
        return dataclasses.replace(self, schema=schema)

    def as_stored(self) -> "Table":
        """Return this table with the schema inferred from its files, which may include undeclared columns."""
        if not (partitions := self._partitions_in(self.folder)):
            return self
        return self.with_schema(
            dict(read_table(self.folder / self._name_of(max(partitions))).dtypes)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        overwrite_table(
            self._placed(df), self.folder, partition_by=[self._partition_column]
        )

    def replace_unless_empty(self, df: DataFrame) -> int:
        """Stage ``df`` and overwrite the table only if it is non-empty. Return the number of rows written."""
        self.recover()
        staged_batch = self._stage(df)
        if not self._partitions_in(staged_batch):
            self._rewrites.close(staged_batch)
            return 0
        self._publish(staged_batch, self._partitions_in(self.folder))
        return self.read().count()

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicate keys."""
        append_to_table(self._placed(df), self.folder, [self._partition_column])

    def upsert(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Delete the existing rows that match a row of ``scope`` and insert ``df``.

        ``scope`` contains a subset of the key columns and must cover ``df``. It defaults to the keys
        of ``df``; a wider scope also deletes rows. Only the affected partitions are written, once each.
        Both DataFrames are evaluated more than once, so they should be materialized or small.
        """
        self._finish_rewrites()
        scope = select_columns(df, *self.keys) if scope is None else scope
        if affected_partitions := self._stored_partitions_of(scope):
            unchanged_df = self._read_partitions(affected_partitions).join(
                scope, scope.columns, "left_anti"
            )
            self._publish(
                self._stage(unchanged_df.unionByName(cast_to_schema(df, self.schema))),
                affected_partitions,
            )
        else:
            self.append(df)

    def load(self, build_batch: Callable[[], DataFrame]) -> LoadResult:
        """Write a batch exactly once and retain it in the journal for the ``followers``.

        ``build_batch`` is called after recovery and returns the rows to append. If they have an
        ``action`` column they may also update existing rows, and are upserted. The result includes
        any batch recovered from an interrupted load, and remains readable until the next ``load``
        or ``expire``.
        """
        self.expire()
        batches = self.recover()
        n_recovered = self._batch_rows(batches).count() if batches else 0

        df, write_fn = build_batch(), self.upsert
        if "action" not in df.columns:
            df = with_columns(df, action="'insert'")
            write_fn = self._append_and_compact
        staged_batch = self._changes.stage(cast_to_schema(df, self._change_schema))
        if n_new := self._batch_rows([staged_batch]).count():
            self._changes.record(staged_batch)
            self._apply(staged_batch, write_fn)
            batches.append(staged_batch)
        else:
            self._changes.close(staged_batch)
        log.info("%s: stored %d rows", self.folder.name, n_recovered + n_new)
        return LoadResult(self._batch_rows(batches), n_recovered + n_new)

    def follow(
        self, follower: str, update_fn: Callable[[DataFrame], Result]
    ) -> Result | None:
        """Call ``update_fn`` with the loaded rows that ``follower`` has not yet processed, if any."""
        if follower not in self.followers:
            raise ValueError(f"{self.folder.name} keeps no loads for {follower}")
        self.recover()
        pending_batches = self._changes.batches(lacking=follower)
        if not pending_batches:
            return None
        result = update_fn(self._batch_rows(pending_batches))
        self._changes.mark(pending_batches, follower)
        return result

    def expire(self) -> None:
        """Remove the journal batches that every follower has processed.

        A follower whose folder doesn't exist is ignored: it will be built from the full table.
        """
        required_steps = [
            _APPLIED,
            *(name for name in self.followers if (self.folder.parent / name).exists()),
        ]
        for batch in self._changes.batches():
            if all(self._changes.has(batch, step) for step in required_steps):
                self._changes.close(batch)

    def recover(self) -> list[Folder]:
        """Complete any interrupted upsert or load, and return the batches that were replayed."""
        self._finish_rewrites()
        unapplied_batches = self._changes.batches(lacking=_APPLIED)
        for batch in unapplied_batches:
            self._apply(batch, self.upsert)
        return unapplied_batches

    def note_rule(self, config: object) -> None:
        """Record the config (a dataclass) that the table was just built with."""
        self.folder.touch(_get_config_marker(config))

    def check_rule(self, config: object) -> None:
        """Raise ``ValueError`` if the table was built with a different config."""
        markers = [
            name
            for name in self.folder.names()
            if name.startswith(_CONFIG_MARKER_PREFIX)
        ]
        if markers and _get_config_marker(config) not in markers:
            raise ValueError(
                f"{self.folder.path} was built with other settings than {config}: {markers[0]}"
            )

    def _append_and_compact(self, df: DataFrame) -> None:
        affected_partitions = self._stored_partitions_of(df)
        self.append(df)
        if fragmented_partitions := self._crowded(affected_partitions):
            self._publish(
                self._stage(self._read_partitions(fragmented_partitions)),
                fragmented_partitions,
            )

    def _crowded(self, partitions: set[int]) -> set[int]:
        """Return the partitions to compact. Spark lists them all at once; only those with many files are sized."""
        file_counts = Counter(
            path.split("/")[-2]
            for path in self._read_partitions(partitions).inputFiles()
        )
        candidates = (
            p for p in partitions if file_counts[self._name_of(p)] > _MAX_EXTRA_FILES
        )
        sizes = {p: (self.folder / self._name_of(p)).signature() for p in candidates}
        return {
            p
            for p, size in sizes.items()
            if size.n_files > _MAX_EXTRA_FILES + size.n_bytes // _TARGET_FILE_BYTES
        }

    def _stage(self, df: DataFrame) -> Folder:
        return self._rewrites.stage(self._placed(df), [self._partition_column])

    def _publish(self, staged_batch: Folder, replaced_partitions: set[int]) -> None:
        """Swap in the staged partitions, dropping any ``replaced_partitions`` that have no staged replacement."""
        for emptied_partition in replaced_partitions - self._partitions_in(
            staged_batch
        ):
            (staged_batch / _EMPTIED_MARKER).touch(self._name_of(emptied_partition))
        self._rewrites.record(staged_batch)
        self._finish_rewrites()

    def _finish_rewrites(self) -> None:
        """Publish pending rewrites. Resumable at any point, since a partition stays staged until it is published."""
        for staged_batch in self._rewrites.batches():
            pending = self._partitions_in(staged_batch)
            outdated = (
                pending | self._partitions_in(staged_batch / _EMPTIED_MARKER)
            ) & self._partitions_in(self.folder)
            if outdated:
                self.folder.move_entries(
                    map(self._name_of, outdated),
                    self._retired / f"before-{staged_batch.name}",
                )
            staged_batch.move_entries(map(self._name_of, pending), self.folder)
            self._rewrites.close(staged_batch)

    def _apply(self, batch: Folder, write_fn: Callable[[DataFrame], None]) -> None:
        write_fn(self._batch_rows([batch]))
        self._changes.mark([batch], _APPLIED)

    def _batch_rows(self, batches: Sequence[Folder]) -> DataFrame:
        return read_folders(self.folder.spark, batches, self._change_schema)

    def _read_partitions(self, partitions: Iterable[int]) -> DataFrame:
        """Read partitions by path, so that Spark doesn't list the files of the whole table."""
        return read_folders(
            self.folder.spark,
            [self.folder / self._name_of(p) for p in sorted(partitions)],
            self.schema,
        )

    def _stored_partitions_of(self, df: DataFrame) -> set[int]:
        existing = self._partitions_in(self.folder)
        return existing and existing & {
            row[0] for row in df.selectExpr(self._partition).distinct().collect()
        }

    def _partitions_in(self, folder: Folder) -> set[int]:
        partition_specs = [name.split("=") for name in folder.names() if "=" in name]
        if unexpected_columns := {column for column, _ in partition_specs} - {
            self._partition_column
        }:
            raise ValueError(
                f"{folder.path} is partitioned by {unexpected_columns.pop()}, not {self._partition_column}"
            )
        return {int(value) for _, value in partition_specs}

    def _name_of(self, partition: int) -> str:
        return f"{self._partition_column}={partition}"

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance, so each partition goes to one task, or several if it is large.

        The writer sorts by partition anyway. Also sorting by key lets key filters skip most Parquet pages.
        """
        output_df = with_columns(
            cast_to_schema(df, self.schema), **{self._partition_column: self._partition}
        )
        return output_df.hint("rebalance", self._partition_column).sortWithinPartitions(
            self._partition_column, *self.keys
        )

    @property
    def _partition(self) -> str:
        return (
            f"pmod(xxhash64({', '.join(self.keys)}), {self.buckets})"
            if self.buckets
            else self.period.of(self.date)
        )

    @property
    def _partition_column(self) -> str:
        return "bucket" if self.buckets else self.period.value

    @property
    def _change_schema(self) -> Schema:
        return {**self.schema, "action": "string"}

    @property
    def _changes(self) -> BatchJournal:
        return BatchJournal(self.folder / "_changes", self._retired)

    @property
    def _rewrites(self) -> BatchJournal:
        return BatchJournal(self.folder / "_rewrites", self._retired)

    @property
    def _retired(self) -> Folder:
        """The archive folder for superseded data. The library never reads or deletes it."""
        return self.folder / "_retired"


def _get_config_marker(config: object) -> str:
    return _CONFIG_MARKER_PREFIX + "_".join(
        f"{value:.15g}" for value in dataclasses.astuple(config)
    )
