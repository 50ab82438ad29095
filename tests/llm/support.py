"""Small test corpora and reference implementations of logic shared by the operators. All text here is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import data_dir, frame

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ble ca de er fo gi ha in ko lu me no or pa re si tion ul ve".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def generate_text(
    seed: object, n_words: int = 60, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Éa ÉA éa 😀😀 中文 word gap \x00 \x1c\x85",
    "line\r\nline\nline\n\n \n \nline",
    "x" * 200_000,
    "again " * 3_000,
    generate_text("long", 40_000),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with ``doc_id`` starting at 0."""
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)],
    )


def make_edge_case_documents(
    spark: SparkSession, conflicting_columns: Iterable[str] = ()
) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus an all-NULL row, a NULL ID and a duplicate row, with unrelated extra columns."""
    duplicate_row = (100, generate_text("repeated"), None, None, None)
    extra_rows_df = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (),
            (None, generate_text("nameless"), "en", "web"),
            duplicate_row,
            duplicate_row,
        ],
    )
    docs = documents(spark, EDGE_CASE_TEXTS).union(extra_rows_df)
    extra_columns = {
        *conflicting_columns,
        "_input",
        "_0",
        "_salt",
        "_key0",
        "a.b",
    } - set(DOCUMENTS_SCHEMA)
    return docs.selectExpr(
        "*", *(f"'unrelated' AS `{name}`" for name in sorted(extra_columns))
    )


def by_id(rows: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in rows.collect()}


def read_shared_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def run_duckdb_query(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
