"""Queries that run each corpus operator on a data directory and return a compact report."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from clickgauge.llm.common import tables
from clickgauge.llm.dedup.decontamination import find_benchmark_leaks
from clickgauge.llm.dedup.near_duplicates import group_near_duplicates
from clickgauge.llm.dedup.recompression import remove_repeated_passages
from clickgauge.llm.dedup.suffix_array import remove_repeated_bytes
from clickgauge.llm.extraction.articles import extract_articles
from clickgauge.llm.extraction.identifiers import KINDS, SEED_KINDS
from clickgauge.llm.extraction.merge_replay import Vocabulary
from clickgauge.llm.extraction.personal_data import find_personal_data
from clickgauge.llm.extraction.tokens import encode_texts
from clickgauge.llm.filters.language import fit_language_model, identify_language
from clickgauge.llm.filters.quality_classifier import fit_quality_model, score_quality
from clickgauge.llm.filters.quality_rules import apply_quality_rules

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load ``RANK_FILE`` from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; report removal counts and a hash of the remainder."""
    return remove_repeated_bytes(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items leaked in each document and the maximum item coverage."""
    documents = tables.documents(spark, data_dir)
    benchmark = tables.benchmark(spark, data_dir)
    return find_benchmark_leaks(documents, benchmark).select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        concat_ws(",", col("matches.item_id").cast("array<string>")).alias("item_ids"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = tables.documents(spark, data_dir).withColumn(
        "held_out", _fold_id(4) == 2
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    columns = ("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")
    return identify_language(documents, model).select(*columns)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three label folds from training."""
    documents = tables.documents(spark, data_dir)
    is_held_out = _fold_id(3) == 1
    model = fit_quality_model(
        documents, tables.labels(spark, data_dir).filter(~is_held_out)
    )
    scored_df = score_quality(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with hashes of its token ids and decoded text."""
    encoded_df = encode_texts(
        tables.documents(spark, data_dir), multilingual_vocabulary(), audit=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report counts and the remainder's hash."""
    return remove_repeated_passages(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main text metrics and its weakly supervised filter result."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = apply_quality_rules(tables.documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "probability"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether it is the representative."""
    clusters = group_near_duplicates(tables.documents(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    articles = extract_articles(tables.pages(spark, data_dir))
    return articles.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as counts by kind and a list of ``kind:start:end`` spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_personal_data(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(SEED_KINDS), 256).alias("base_sha256"),
        format_spans(KINDS).alias("spans"),
    )


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
