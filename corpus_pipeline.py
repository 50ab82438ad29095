"""Turn raw documents into training token ids: filter, deduplicate, redact secrets, mix and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All
but the last return the document ``COLUMNS`` and drop any extra input columns. Every stage accepts an
empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT

Each stage's result is saved under its name in ``OUTPUT``. Rerun the command to resume an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import with_columns, select_columns
from factorloom.llm import bpe
from factorloom.llm.character_models import bootstrap_samples, fit_character_models
from factorloom.llm.jaccard_join import drop_near_duplicates
from factorloom.llm.mixing import mix_documents
from factorloom.llm.quality_rules import apply_quality_rules
from factorloom.llm.queries import read_input
from factorloom.llm.secret_scan import RandomTokenRule, redact_secrets
from factorloom.llm.stages import build_stages, count_documents_by_stage
from factorloom.session import get_or_create_session
from factorloom.sources.folders import Folder
from factorloom.sources.scratch import IterationCheckpointer, scratch_scope

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that fail the calibrated rules, including NULL and empty texts. Rows are evaluated independently."""
    evaluated_df = apply_quality_rules(
        docs, read_input(spark, data_dir, "labels"), keep=COLUMNS
    )
    return select_columns(evaluated_df.filter("kept"), *COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no id or no words are retained."""
    return drop_near_duplicates(select_columns(docs, *COLUMNS))


def blank_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. No rows are dropped; clean rows are unchanged."""
    redacted_df = redact_secrets(
        docs,
        RandomTokenRule(fit_character_models(bootstrap_samples(docs))),
        keep=COLUMNS,
    )
    return select_columns(
        with_columns(redacted_df, n_chars="IF(n_secrets > 0, length(text), n_chars)"),
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. NULL counts as its own group.

    Texts with no words are dropped. Duplicate rows are either all kept or all dropped.
    """
    return select_columns(mix_documents(docs, keep=COLUMNS).filter("kept"), *COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for NULL text) and whether they decode to the original text."""
    hashed_df = with_columns(docs, text_sha256="sha2(nvl(string(text), ''), 256)")
    encoded_df = bpe.encode(
        hashed_df,
        bpe.load_tokenizer(),
        ["doc_id", "lang", "source", "text_sha256"],
        and_decode=True,
    )
    checked_df = with_columns(
        encoded_df,
        n_tokens="bigint(size(token_ids))",
        round_trips="sha2(decoded, 256) = text_sha256",
    )
    return checked_df.drop("decoded", "text_sha256")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", blank_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in a folder, checkpointing each result to Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the stages' results, or that of a stopped run"
    )
    args = parser.parse_args()
    spark = get_or_create_session()
    inputs = Folder(spark, args.data_dir)
    output = Folder(spark, args.output)
    build_stages(inputs, output, STAGES)
    count_documents_by_stage(inputs, output, STAGES).orderBy(
        "documents", ascending=False
    ).show(truncate=False)


if __name__ == "__main__":
    main()
