"""Predefined queries that run the corpus operators over full tables. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.sql import with_columns, select_columns
from factorloom.llm import bpe
from factorloom.llm.character_models import bootstrap_samples, fit_character_models
from factorloom.llm.embedding_dedup import find_embedding_near_duplicates
from factorloom.llm.importance_resampling import resample_by_importance
from factorloom.llm.jaccard_join import jaccard_join
from factorloom.llm.language_model import score_texts, train_language_model
from factorloom.llm.license_scan import find_licenses
from factorloom.llm.mixing import mix_documents
from factorloom.llm.quality_rules import apply_quality_rules
from factorloom.llm.secret_scan import BASE_KINDS, RandomTokenRule, find_secrets


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of the good documents in each language."""
    return apply_quality_rules(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled good, and sample as many as are estimated to be good."""
    return resample_by_importance(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return checksums for comparing tokenizers."""
    encoded = bpe.encode(
        read_input(spark, data_dir, "documents"), bpe.load_tokenizer(), and_decode=True
    )
    return select_columns(
        encoded,
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join(read_input(spark, data_dir, "documents")).documents.drop(
        "n_rows"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, with counts by kind and a checksum of the full pattern-match spans."""
    docs = read_input(spark, data_dir, "documents")
    with_secrets = find_secrets(
        docs,
        RandomTokenRule(fit_character_models(bootstrap_samples(docs))),
        with_names=True,
    )
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    count_template = "bigint(size(filter(secrets, s -> s.kind = '{}')))"
    return select_columns(
        with_secrets,
        "doc_id",
        **{f"n_{kind}": count_template.format(kind) for kind in BASE_KINDS},
        base_sha256=f"""sha2({spans_template.format("filter(secrets, s -> s.kind != 'random')")}, 256)""",
        spans=spans_template.format("secrets"),
        n_random=count_template.format("random"),
    )


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of all tokens, rebalancing the shares of sources, languages and topics."""
    return mix_documents(
        read_input(spark, data_dir, "documents"), keep=["doc_id", "source", "lang"]
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors with a cosine similarity of 0.95 or more, and keep the first of each group."""
    return find_embedding_near_duplicates(read_input(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an n-gram model of the corpus, holding out one seventh from training."""
    docs = with_columns(
        read_input(spark, data_dir, "documents"),
        held_out="crc32(string(doc_id)) % 7 <=> 2",
    )
    scored = score_texts(
        docs,
        train_language_model(docs.filter("NOT held_out")),
        keep=["doc_id", "held_out"],
    )
    columns = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    return select_columns(scored, *columns, perplexity="pow(10, -score / n_tokens)")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document and their most restrictive category."""
    with_licenses = find_licenses(read_input(spark, data_dir, "documents"))
    return with_columns(
        with_licenses,
        licenses="array_join(licenses, ',')",
        sentences="array_join(sentences, ',')",
    )
