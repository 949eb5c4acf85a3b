"""Quality filtering by weak supervision, using only built-in Spark expressions.

Heuristic rules (labelling functions) vote good or bad, or abstain. A label model estimates each
rule's accuracy from agreement rates across the corpus, and documents are filtered on their
posterior probability of being good. A single bad vote from an inaccurate rule is therefore not
enough to drop a document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from clickgauge.llm.common.frames import materialize
from clickgauge.llm.filters.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from clickgauge.operators.frames import with_pushdown_barrier

# In Spark regexes, whitespace is the space plus the ASCII controls from tab to carriage return.
_WORD_PATTERN = r"\S+"
_MAX_RULES = 12

# Matches words that are not all lowercase letters, capturing from one character before the first
# non-lowercase character. This skips most words but retains everything the patterns below count.
_MARKED_WORD_PATTERN = r"\G[\p{Ll}\s]*([\p{Ll}\s][^\p{Ll}\s]\S*)"
_PLAIN_WORD_PATTERN = r"(?<!\S)\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:!?]?(?!\S)"
# Maps each count metric to the regex that matches one occurrence.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\s]",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
}


class Rule(NamedTuple):
    """A labelling function on ``part / whole``: good within ``good``, bad outside ``tolerated``.

    The rule abstains when the ratio falls between the two ranges or is undefined.
    """

    name: str
    part: str
    whole: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        """Return the vote expression: 1 (good), -1 (bad) or 0 (abstain)."""
        ratio = try_divide(expr(self.part), expr(self.whole))
        vote_expr = when(ratio.between(*self.good), GOOD).when(
            ~ratio.between(*self.tolerated), BAD
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    Rule("word_length", "word_chars", "n_words", (3.5, 8), (3, 10)),
    Rule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("non_letters", "n_non_letters", "word_chars", (0, 0.1), (0, 0.2)),
    Rule("capitals", "n_capitals", "word_chars", (0, 0.1), (0, 0.3)),
    Rule("mark_runs", "n_mark_runs", "n_words", (0, 0.01), (0, 0.1)),
    Rule("plain_words", "n_plain_words", "n_words", (0.8, 1), (0.65, 1)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    Rule("repeated_words", "n_repeat_words", "n_words", (0, 0.2), (0, 0.4)),
    Rule(
        "vocabulary",
        "n_distinct_words",
        "sqrt(n_words)",
        (5, float("inf")),
        (3, float("inf")),
    ),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return per-document metrics with ``votes``, ``probability``, ``base_failed`` and ``kept``.

    A document fails the base checks if it has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent repeated words. Otherwise, it is kept if its probability of being
    good is at least ``min_probability``.

    Null and empty texts have all-zero metrics and fail. Long texts are not truncated. Every row is
    evaluated and counted separately, including duplicates and rows with null ids. Other columns are
    ignored, and empty input produces empty output.
    """
    votes = array(*(rule.vote() for rule in rules))
    votes_df = materialize(measure_texts(documents)).withColumn("votes", votes)
    model = fit_rule_accuracies(votes_df, len(rules))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        votes_df.withColumn("probability", model.posterior(col("votes")))
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("probability") >= min_probability)
        )
    )


def fit_rule_accuracies(votes_df: DataFrame, rule_count: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all documents.

    Document counts per vote pattern are sufficient statistics for the fit, so at most
    ``3 ** rule_count`` rows are collected to the driver.
    """
    if not 0 < rule_count <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules are supported")
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    return fit_label_model(pattern_counts, rule_count)


def measure_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics the rules use. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by word trigrams that occur more than once in the text.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(concat_ws(" ", "marked"), lit(pattern))

    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    tokenized_df = with_pushdown_barrier(
        texts,
        words=regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        marked=regexp_extract_all(
            concat(lit(" "), "text"), lit(_MARKED_WORD_PATTERN), 1
        ),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_distinct_words": size(array_distinct("words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(col("suspects")),
        "n_plain_words": size("words")
        - size("marked")
        + count_matches(_PLAIN_WORD_PATTERN),
        **{name: count_matches(pattern) for name, pattern in _COUNT_PATTERNS.items()},
    }
    hashed_df = with_pushdown_barrier(tokenized_df, keys=_window_keys(col("words")))
    sorted_keys_df = with_pushdown_barrier(hashed_df, keys=sort_array("keys"))
    return with_pushdown_barrier(
        sorted_keys_df, suspects=_find_repeat_candidates(col("words"), col("keys"))
    ).select(
        "doc_id", *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _window_keys(words: Column) -> Column:
    """Pack each word trigram's hash (high 32 bits) and position (low 32 bits) into a long."""

    def pack_key(third_word: Column, pos: Column) -> Column:
        trigram_hash = F.hash(get(words, pos), get(words, pos + 1), third_word).cast(
            "long"
        )
        return shiftleft(trigram_hash, 32).bitwiseOR(pos)

    return transform(F.slice(words, 3, size(words)), pack_key)


def _find_repeat_candidates(words: Column, sorted_keys: Column) -> Column:
    """Return sorted ``(phrase, at)`` structs for trigrams whose hash occurs more than once."""

    def build_candidate(i: Column) -> Column:
        pos = sorted_keys[i].bitwiseAND(2**31 - 1).cast("int")
        phrase = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("at"))

    duplicate_indices = _adjacent_duplicate_indices(
        sorted_keys, lambda key: shiftright(key, 32)
    )
    return sort_array(transform(duplicate_indices, build_candidate))


def _count_words_in_repeats(candidates: Column) -> Column:
    duplicate_indices = _adjacent_duplicate_indices(
        candidates, lambda trigram: trigram["phrase"]
    )
    word_positions = transform(
        duplicate_indices,
        lambda i: sequence(candidates[i]["at"], candidates[i]["at"] + 2),
    )
    return size(array_distinct(flatten(word_positions)))


def _adjacent_duplicate_indices(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the indices of items whose key equals that of the previous or next item."""
    indices = sequence(lit(1), size(items))
    duplicate_indices = F.filter(
        indices, lambda i: key_fn(get(items, i)) == key_fn(get(items, i - 1))
    )
    return array_distinct(
        flatten(transform(duplicate_indices, lambda i: array(i - 1, i)))
    )
