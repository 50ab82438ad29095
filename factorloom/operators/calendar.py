"""Trading calendar. Its size doesn't grow with the number of instruments, so it is broadcast."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from factorloom.sources.scratch import create_local_df


def broadcast_join_on_date(
    df: DataFrame, per_date_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Broadcast join a table with one row per ``trade_date`` to avoid shuffling ``df``."""
    return df.join(broadcast(per_date_df), "trade_date", how)


@dataclass(frozen=True)
class Calendar:
    """Distinct trading dates in ascending order; ``day_no`` is a date's zero-based index."""

    spark: SparkSession
    dates: tuple[dt.date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from the distinct non-null trade dates in ``df``."""
        date_rows = df.select("trade_date").distinct().collect()
        return cls(
            df.sparkSession,
            tuple(sorted(row[0] for row in date_rows if row[0] is not None)),
        )

    def __len__(self) -> int:
        return len(self.dates)

    def frame(self) -> DataFrame:
        """Return the calendar as a DataFrame with one row per date."""
        return create_local_df(
            self.spark, enumerate(self.dates), {"day_no": "int", "trade_date": "date"}
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``day_no``, which is NULL for a date outside the calendar."""
        return broadcast_join_on_date(df, self.frame())

    def date_at(self, day_no: str) -> str:
        """Return a SQL expression for the date at index ``day_no``, or NULL if out of range."""
        dates_csv = ",".join(date.isoformat() for date in self.dates)
        return f"get(try_cast(split('{dates_csv}', ',') AS ARRAY<DATE>), int({day_no}))"
