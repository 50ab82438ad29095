"""Pass input columns through an operator without column name collisions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from factorloom.functions.sql import select_columns, quoted


class PassthroughColumns:
    """Track the ``names`` of the columns to ``keep``, excluding any replaced by ``result_columns``.

    Inside an operator they are renamed to ``aliases``, so they cannot collide with its intermediate columns.
    """

    def __init__(self, keep: Iterable[str], result_columns: Iterable[str]) -> None:
        self._results = list(result_columns)
        self.names = [name for name in keep if name.lower() not in self._results]
        self.aliases = [f"_carried{index}" for index in range(len(self.names))]

    def hide(self, df: DataFrame, /, **exprs: str) -> DataFrame:
        """Select the passthrough columns under their aliases, followed by the SQL expressions in ``exprs``."""
        return select_columns(
            df, **dict(zip(self.aliases, map(quoted, self.names), strict=True)), **exprs
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Select the passthrough columns under their original names, followed by the result columns."""
        return select_columns(df, *self.aliases, *self._results).toDF(
            *self.names, *self._results
        )
