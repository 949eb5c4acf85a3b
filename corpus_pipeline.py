"""Pipeline that cleans raw documents and encodes them as token ids for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the previous stage's output. ``DATA_DIR`` contains the ``documents`` and
``benchmark`` tables. The ``TOKENIZER_DIR`` environment variable points to the vocabulary directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from clickgauge.llm.common import tables
from clickgauge.llm.common.frames import materialize
from clickgauge.llm.dedup.decontamination import find_benchmark_leaks
from clickgauge.llm.dedup.near_duplicates import drop_near_duplicates
from clickgauge.llm.extraction.personal_data import find_personal_data, redact_spans
from clickgauge.llm.extraction.tokens import encode_texts
from clickgauge.llm.filters.language import (
    fit_language_model,
    identify_language,
    is_identified,
)
from clickgauge.llm.queries import multilingual_vocabulary
from clickgauge.session import build_session

# Every stage drops other columns, never truncates text and returns no rows for empty input.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep confidently identified documents.

    Null texts and texts without letters are dropped. A null ``lang`` does not exclude a row,
    unless all labels are null and there is no training data. Duplicate rows get the same result.
    """
    docs = docs.select(*COLUMNS)
    predictions_df = identify_language(docs, fit_language_model(docs))
    return predictions_df.filter(is_identified()).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group and deduplicate on id and text.

    Rows with no words or a null id are never treated as near duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Null and empty texts are kept."""
    flagged_df = find_benchmark_leaks(
        docs.select(*COLUMNS), tables.benchmark(spark, sf_dir)
    )
    return flagged_df.filter("NOT contaminated").select(*COLUMNS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute ``n_chars`` for redacted texts. All rows and nulls are preserved."""
    pii_df = find_personal_data(docs.select(*COLUMNS))
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    redacted_df = pii_df.withColumn("text", redact_spans(col("text"), col("spans")))
    return redacted_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``, with digests that verify the decoding round trip.

    Null and empty texts produce no tokens.
    """
    encoded_df = encode_texts(
        docs.select(*COLUMNS), multilingual_vocabulary(), audit=True
    )
    return encoded_df.drop("text", "n_chars").withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each output as Parquet in the shared directory."""
    docs = tables.documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
