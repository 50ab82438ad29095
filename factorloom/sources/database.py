"""Read and write panel data in a relational database over parallel JDBC connections."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from factorloom.functions.sql import quoted
from factorloom.sources.schemas import Schema, to_ddl
from factorloom.sources.scratch import is_local_mode, scratch_folder, get_scratch_root

JDBC_URL_SETTING = "spark.factorloom.jdbc.url"


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, extra options such as credentials, and a connection count."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    def table_names(self) -> list[str]:
        """Return the lowercase names of the user tables in the connected database."""
        names = []
        with self._connect() as connection:
            catalog_and_schema = connection.getCatalog(), connection.getSchema()
            result_set = connection.getMetaData().getTables(
                *catalog_and_schema, "%", None
            )
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.append(result_set.getString("TABLE_NAME").lower())
        return sorted(names)

    def read(self, table: str, partition_column: str = "trade_date") -> DataFrame:
        """Read a table, range-partitioned on a date or numeric column. Filters and projections are pushed down."""
        # Query MIN and MAX separately so that each is a single index lookup.
        bound_queries = (
            f"SELECT {agg_func}({self._quoted(partition_column)}) AS bound FROM {table}"
            for agg_func in ("MIN", "MAX")
        )
        lower_bound, upper_bound = (
            self._reader().load(query=query).first()[0] for query in bound_queries
        )
        if lower_bound is None:
            return self._reader().load(dbtable=table)
        return self._reader().load(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=self.connections,
        )

    def replace(
        self, df: DataFrame, table: str, column_types: Schema, key: Sequence[str]
    ) -> None:
        """Create or replace a table with the given Spark SQL ``column_types`` and a unique index on ``key``.

        Each task inserts in a single transaction. A task that fails just after committing would insert
        duplicates on retry; the unique index turns that into an error, both here and in later appends.
        """
        self._writer(df, table).option(
            "createTableColumnTypes", to_ddl(column_types)
        ).save(mode="overwrite")
        key_columns = ", ".join(map(self._quoted, key))
        with self._connect() as connection:
            connection.createStatement().execute(
                f"CREATE UNIQUE INDEX {table}_key ON {table} ({key_columns})"
            )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows into an existing table."""
        self._writer(df, table).save(mode="append")

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**self.options)
        return reader.options(url=self.url, fetchsize=self.batch_rows)

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        repartitioned_df = df.repartition(self.connections, *map(quoted, df.columns))
        writer = repartitioned_df.write.format("jdbc").options(**self.options)
        return writer.options(url=self.url, dbtable=table, batchsize=self.batch_rows)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.factorloom.jdbc.url``.

    In local mode, fall back to a new embedded Derby database if the setting is absent. Derby runs
    inside the session's JVM, so it isn't accessible to other processes.
    """
    if url := spark.conf.get(JDBC_URL_SETTING, None):
        return Database(spark, url)
    scratch_root = get_scratch_root(spark)
    if not is_local_mode(spark) or urlparse(scratch_root.path).scheme not in (
        "",
        "file",
    ):
        raise RuntimeError(
            f"set {JDBC_URL_SETTING} to a database that all executors can reach"
        )
    derby_dir = urlparse(scratch_folder(spark, "database").path).path
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{derby_dir}/derby.log"
    )
    return Database(spark, f"jdbc:derby:{derby_dir}/tables;create=true", connections=4)
