"""CLI commands for the corpus operators. Each reads a Parquet directory and writes a new one."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from clickgauge.command_line import run_command
from clickgauge.llm.dedup.decontamination import find_benchmark_leaks
from clickgauge.llm.dedup.minhash import MinHash
from clickgauge.llm.dedup.near_duplicates import drop_near_duplicates
from clickgauge.llm.dedup.recompression import remove_repeated_passages
from clickgauge.llm.dedup.suffix_array import remove_repeated_bytes
from clickgauge.llm.extraction.articles import extract_articles
from clickgauge.llm.extraction.merge_replay import Vocabulary
from clickgauge.llm.extraction.personal_data import find_personal_data, redact_spans
from clickgauge.llm.extraction.tokens import decode_ids, encode_texts
from clickgauge.llm.filters.language import fit_language_model, identify_language
from clickgauge.llm.filters.quality_classifier import fit_quality_model, score_quality
from clickgauge.llm.filters.quality_rules import apply_quality_rules

_OPTIONS = {
    "source": {"help": "Parquet folder to read"},
    "output": {"help": "new Parquet folder to write"},
    "benchmark": {"help": "Parquet folder of test items: item_id, text"},
    "examples": {"help": "Parquet folder of texts in known languages: text, lang"},
    "labels": {
        "help": "Parquet folder that judges some of the documents: doc_id, quality"
    },
    "ranks": {"help": "vocabulary file with one Base64 token and its rank per line"},
    "length": {"type": int, "help": "least length of a repeat (default: %(default)s)"},
    "percent": {
        "type": int,
        "help": "least share of common shingles (default: %(default)s)",
    },
}


def extract(spark: SparkSession, source: str, output: str) -> None:
    """Extract the main text from web pages (page_id, url, html)."""
    extract_articles(spark.read.parquet(source)).write.parquet(output)


def identify(spark: SparkSession, source: str, examples: str, output: str) -> None:
    """Identify each document's language with a model trained on the examples."""
    model = fit_language_model(spark.read.parquet(examples))
    identify_language(spark.read.parquet(source), model).write.parquet(output)


def classify(spark: SparkSession, source: str, labels: str, output: str) -> None:
    """Score document quality with a classifier trained on the labelled documents."""
    documents = spark.read.parquet(source)
    model = fit_quality_model(documents, spark.read.parquet(labels))
    score_quality(documents, model).write.parquet(output)


def vote(spark: SparkSession, source: str, output: str) -> None:
    """Compute document metrics and assess quality with weighted rules, without labels."""
    apply_quality_rules(spark.read.parquet(source)).write.parquet(output)


def drop_copies(
    spark: SparkSession, source: str, output: str, percent: int = 75
) -> None:
    """Deduplicate documents, keeping one per cluster of near duplicates."""
    drop_near_duplicates(
        spark.read.parquet(source), MinHash(percent=percent)
    ).write.parquet(output)


def cut_bytes(spark: SparkSession, source: str, output: str, length: int = 400) -> None:
    """Remove long byte sequences that occur more than once."""
    remove_repeated_bytes(spark.read.parquet(source), length).write.parquet(output)


def cut_passages(
    spark: SparkSession, source: str, output: str, length: int = 50
) -> None:
    """Remove long word sequences that also occur in a document with a lower id."""
    remove_repeated_passages(spark.read.parquet(source), length).write.parquet(output)


def find_leaks(spark: SparkSession, source: str, benchmark: str, output: str) -> None:
    """Annotate each document with the benchmark items it contains, even if reordered."""
    documents = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    find_benchmark_leaks(documents, items).write.parquet(output)


def redact(spark: SparkSession, source: str, output: str) -> None:
    """Replace PII and credentials with placeholders such as [EMAIL]."""
    annotated = find_personal_data(spark.read.parquet(source))
    redacted = annotated.withColumn("text", redact_spans(col("text"), col("spans")))
    redacted.drop("spans").write.parquet(output)


def encode(spark: SparkSession, source: str, ranks: str, output: str) -> None:
    """Replace each text with its token ids."""
    encoded = encode_texts(spark.read.parquet(source), Vocabulary.from_rank_file(ranks))
    encoded.drop("text").write.parquet(output)


def decode(spark: SparkSession, source: str, ranks: str, output: str) -> None:
    """Replace token ids with their decoded bytes."""
    decoded = decode_ids(spark.read.parquet(source), Vocabulary.from_rank_file(ranks))
    decoded.drop("ids").write.parquet(output)


COMMANDS = (
    extract,
    identify,
    classify,
    vote,
    drop_copies,
    cut_bytes,
    cut_passages,
    find_leaks,
    redact,
    encode,
    decode,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of :data:`COMMANDS`."""
    description = "Prepare documents (doc_id, text) for training language models."
    parser = ArgumentParser(prog="clickgauge.llm", description=description)
    run_command(parser, COMMANDS, _OPTIONS, argv)
