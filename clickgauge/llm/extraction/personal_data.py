"""Detect personal data (PII) by pattern bootstrapping, using only built-in Spark expressions.

Seeds are well-formed email addresses, IP addresses, card and phone numbers, and codes that follow
a label such as "password". Their context words become patterns, and patterns and values are scored
alternately (Agichtein and Gravano, 2000). A high-confidence pattern, such as "reach me at", then
detects identifiers that have no dedicated regular expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exp,
    explode,
    get,
    greatest,
    inline,
    lit,
    log1p,
    posexplode,
    size,
    sort_array,
    struct,
    substr,
    substring,
    upper,
    when,
    xxhash64,
)

from clickgauge.llm.common.frames import (
    DOCUMENT_KEY,
    join_document_results,
    join_aggregate,
    materialize,
)
from clickgauge.llm.extraction.identifiers import (
    CANDIDATE_KIND,
    context_words,
    find_mentions,
)
from clickgauge.operators.frames import with_pushdown_barrier
from clickgauge.operators.skew import fits_broadcast

# One- or two-word labels for credentials and personal numbers.
LABELS = (
    "account number",
    "api key",
    "iban",
    "passport",
    "password",
    "secret",
    "ssn",
    "token",
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns during bootstrapping.

    A pattern's confidence is the fraction of its corpus-wide occurrences next to a trusted value.
    An occurrence next to an ordinary word counts as a full negative, while one next to an unscored
    identifier is weighted by ``unknown_weight``. A pattern needs ``min_confidence`` and at least
    ``min_support`` distinct trusted values. ``rounds`` limits the propagation steps from a seed.

    Codes that follow one of the ``labels`` are also seeds, provided the label precedes at least
    ``min_support`` distinct codes, in at least ``min_confidence`` of its occurrences.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    unknown_weight: float = 0.25
    rounds: int = 3
    labels: tuple[str, ...] = LABELS


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add ``spans``: the ``start``, exclusive ``end`` and ``kind`` of each match, sorted by offset.

    Offsets are in code points. Kinds are ``email``, ``ip``, ``card`` and ``phone``, which may
    overlap each other, and ``identifier`` for every occurrence of a value found by bootstrapping.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows get the same
    result, and ids may be null. An existing ``spans`` column is replaced and other columns are
    preserved. Empty input produces empty output.
    """
    mentions = materialize(find_mentions(documents))
    graph = materialize(_build_pattern_graph(documents, mentions, config))
    seeds, candidates = (
        mentions.filter(f"kind {op} '{CANDIDATE_KIND}'") for op in ("!=", "=")
    )
    discovered = candidates.join(
        _find_trusted_values(graph, config), "value", "left_semi"
    )
    spans = sort_array(collect_list(struct("start", "end", "kind"))).alias("spans")
    document_spans = seeds.unionByName(discovered).groupBy(*DOCUMENT_KEY).agg(spans)
    return join_document_results(documents, document_spans).withColumn(
        "spans", coalesce("spans", array())
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlaps are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], gap, lit("["), upper(span["kind"]), lit("]"))
        return struct(
            when(span["start"] >= acc["end"], redacted)
            .otherwise(acc["text"])
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(spans, initial, redact_span, append_remainder)


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Build edges from each ``pattern`` that could meet the thresholds to each adjacent ``value``.

    Each edge has its co-occurrence count ``uses``, the value's ``is_seed`` flag, and
    ``other_uses``, the number of times the pattern occurs without an adjacent identifier.
    """

    def hash_pattern(side: str, num_words: int) -> Column:
        words = F.slice(side, -num_words, num_words)
        hashes = xxhash64(lit(side), words).alias("pattern"), xxhash64(words).alias(
            "phrase"
        )
        return when(size(side) >= num_words, struct(*hashes))

    contexts = array(
        hash_pattern("before", 1), hash_pattern("before", 2), hash_pattern("after", 2)
    )
    label_hashes = [
        xxhash64(lit("before"), context_words(lit(label))) for label in config.labels
    ]
    is_seed = (col("kind") != CANDIDATE_KIND) | col("pattern").isin(label_hashes)
    edges = materialize(
        mentions.select("value", "kind", inline(array_compact(contexts)))
        .groupBy("pattern", "phrase", "value")
        .agg(count("*").alias("uses"), bool_or(is_seed).alias("is_seed"))
    )
    patterns = materialize(
        edges.groupBy("pattern", "phrase")
        .agg(F.sum("uses").alias("filled"), count("*").alias("support"))
        .filter(col("support") >= config.min_support)
    )
    eligible_patterns = (
        patterns.join(_count_phrases(documents, patterns.select("phrase")), "phrase")
        .filter(col("filled") >= config.min_confidence * col("count"))
        .selectExpr("pattern", "greatest(count - filled, 0) AS other_uses")
    )
    return edges.join(eligible_patterns, "pattern").drop("phrase")


def _count_phrases(documents: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count corpus occurrences of each target ``phrase``, a unigram or bigram hash."""
    words = with_pushdown_barrier(
        documents.select("text"), words=context_words(col("text"))
    )
    next_word = get("words", col("n") + 1)
    bigram_hash = when(next_word.isNotNull(), xxhash64("word", next_word))
    phrases = words.select("words", posexplode("words").alias("n", "word")).select(
        explode(array(xxhash64("word"), bigram_hash)).alias("phrase")
    )
    if fits_broadcast(target_phrases, 16 * target_phrases.count()):
        return (
            phrases.join(broadcast(target_phrases), "phrase", "left_semi")
            .groupBy("phrase")
            .count()
        )
    return phrases.groupBy("phrase").count()


def _find_trusted_values(graph: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return each ``value`` that is a seed or matches a trusted pattern, with its ``trust`` score."""
    seeds = materialize(
        graph.filter("is_seed").select("value", lit(1.0).alias("trust")).distinct()
    )
    values, value_count = seeds, seeds.count()
    weight = when(col("trust").isNull(), config.unknown_weight).otherwise(1)
    # Smooth with one negative pseudo-count so a rare pattern can't reach full confidence.
    trials = F.sum(col("uses") * weight) + F.max("other_uses") + 1
    confidence = F.sum(col("uses") * col("trust")) / trials
    for _ in range(config.rounds):
        patterns = (
            graph.join(values, "value", "left")
            .groupBy("pattern")
            .agg(confidence.alias("confidence"), count("trust").alias("support"))
            .filter(col("confidence") >= config.min_confidence)
            .filter(col("support") >= config.min_support)
        )
        noisy_or = 1 - exp(F.sum(log1p(-col("confidence"))))
        trusted_edges = join_aggregate(graph, patterns, "pattern")
        scored = trusted_edges.groupBy("value").agg(noisy_or.alias("trust"))
        values = materialize(
            scored.union(seeds).groupBy("value").agg(F.max("trust").alias("trust"))
        )
        prev_count = value_count
        value_count = values.count()
        if value_count == prev_count:
            break
    return values
