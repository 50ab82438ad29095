"""Readers for the input directory: manually maintained reference lists, raw feeds and stored panels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources import schemas
from factorloom.sources.csv import read_reference_list
from factorloom.sources.folders import Folder
from factorloom.sources.parquet import read_table

# The custom factor table has no declared schema because its columns determine the available factors.
INPUT_SCHEMAS: dict[str, schemas.Schema | None] = {
    "industries": schemas.INDUSTRIES,
    "industry_funds": schemas.INDUSTRY_FUNDS,
    "stock_fund_map": schemas.STOCK_FUND_MAP,
    "index_feed": schemas.INDEX_FEED,
    "fund_feed": schemas.FUND_FEED,
    "stock_feed": schemas.STOCK_FEED,
    "member_feed": schemas.MEMBER_FEED,
    "index_csv_files": schemas.INDEX_CSV_FILES,
    "fund_bars": schemas.FUND_BARS,
    "stock_bars": schemas.STOCK_BARS,
    "outside_scores": schemas.SCORES,
    "custom_factors": None,
}
_REFERENCE_LISTS = ("industries", "industry_funds", "stock_fund_map")


@dataclass(frozen=True)
class Market:
    """A directory that stores each input as a Parquet file or directory named ``<name>.parquet``.

    Reference lists fall back to ``<name>.csv`` if there is no Parquet version.
    """

    spark: SparkSession
    path: str

    def location(self, name: str) -> Folder:
        return Folder(self.spark, self.path) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in _REFERENCE_LISTS and not self.location(name).exists():
            return read_reference_list(
                Folder(self.spark, self.path) / f"{name}.csv", INPUT_SCHEMAS[name]
            )
        return read_table(self.location(name), INPUT_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input as a file stream, processing the oldest files first."""
        reader = self.spark.readStream.schema(schemas.to_ddl(INPUT_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Spark can only stream a single file through a glob pattern, so wrap the name in braces.
        # Raise maxFileAge so late files aren't skipped; the default ignores any a week older than the newest.
        return reader.option("maxFileAge", "36500d").parquet(
            self.location(f"{{{name}}}").path
        )
