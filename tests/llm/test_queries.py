"""End-to-end tests for the corpus queries and pipeline on complete data directories."""

from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib
from itertools import starmap

import pytest
from pyspark.sql.functions import expr, sha2

import corpus_pipeline
from clickgauge.llm import queries
from clickgauge.llm.common import frames, tables
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    make_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import make_reference_encoder


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, small_data) -> plain.Rows:
    return list(
        map(
            tuple,
            tables.documents(spark, small_data).select("doc_id", "text").collect(),
        )
    )


def test_suffix_array_dedup(spark, small_data, texts):
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), n_spans, sha256(kept_bytes))
        for doc_id, n_bytes, n_spans, kept_bytes in plain.without_repeated_bytes(
            texts, 400
        )
    ]
    assert to_multiset(queries.suffix_array_dedup(spark, small_data)) == to_multiset(
        expected
    )


def test_substring_dedup(spark, small_data, texts):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(plain.split_words(kept_text)),
            sha256(kept_text),
        )
        for doc_id, n_words, kept_text in plain.without_repeated_passages(texts, 50)
    ]
    assert to_multiset(queries.substring_dedup(spark, small_data)) == to_multiset(
        expected
    )


def test_near_dedup(spark, small_data, texts):
    assert to_multiset(queries.near_dedup(spark, small_data)) == to_multiset(
        plain.find_near_duplicate_groups(texts)
    )


def test_bpe_round_trip(spark, small_data, texts):
    encode = make_reference_encoder(queries.multilingual_vocabulary())

    def make_expected_row(doc_id, text):
        ids = encode(text or "")
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        )

    assert to_multiset(queries.bpe_round_trip(spark, small_data)) == to_multiset(
        starmap(make_expected_row, texts)
    )


def test_decontamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data
):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = [normalize(row.text) for row in tables.benchmark(spark, data).collect()]
    documents = [
        (r.doc_id, normalize(r.text)) for r in tables.documents(spark, data).collect()
    ]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in documents
    ]
    result = queries.benchmark_decontamination(spark, data)
    assert to_multiset(result.select("doc_id", "contaminated")) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "fold", "accuracy"),
    [
        (queries.language_id, tables.documents, "lang = lang_pred", (4, 2), 0.99),
        (
            queries.quality_classifier,
            tables.labels,
            "quality = predicted",
            (3, 1),
            0.95,
        ),
    ],
)
def test_held_out_accuracy(spark, data, query, truth, is_right, fold, accuracy):
    joined_df = query(spark, data).join(truth(spark, data), "doc_id")
    result = joined_df.select(
        "doc_id", "held_out", expr(is_right).alias("right")
    ).collect()
    n_folds, held_out_fold = fold
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % n_folds == held_out_fold)
        for r in result
    )
    outcomes = [row.right for row in result if row.held_out]
    assert sum(outcomes) >= accuracy * len(outcomes)


def test_html_extraction(spark, data):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page.page_id, page.url, text, len(text)

    expected = map(extract_article, tables.pages(spark, data).collect())
    assert to_multiset(queries.html_extraction(spark, data)) == to_multiset(expected)


def test_quality_rules_and_pii_match_reference_without_python_udfs(
    spark, small_data, texts, monkeypatch
):
    materialized_dfs = []
    original_write = frames.write_through
    monkeypatch.setattr(
        frames,
        "write_through",
        lambda df: materialized_dfs.append(df) or original_write(df),
    )
    rules_df = frames.materialize(queries.quality_rules(spark, small_data))
    pii_df = frames.materialize(queries.personal_data(spark, small_data))
    plans = (
        df._jdf.queryExecution().executedPlan().toString() for df in materialized_dfs
    )
    assert not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)

    metrics_df = rules_df.select(rules_df.columns[:6])
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *plain.compute_text_metrics(text)) for doc_id, text in texts
    )

    def make_expected_row(doc_id, text):
        spans = plain.find_valid_identifiers(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (sum(span[2] == kind for span in spans) for kind in plain.PII_PATTERNS)
        secrets = re.finditer(r'(?i)(?<=token = ")\w+', text or "")
        secret_spans = (
            f"identifier:{secret.start()}:{secret.end()}" for secret in secrets
        )
        return (
            doc_id,
            *counts,
            sha256(serialized_spans),
            ",".join(filter(None, [serialized_spans, *secret_spans])),
        )

    assert to_multiset(pii_df) == to_multiset(starmap(make_expected_row, texts))


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Write a synthetic corpus with a case per stage, edge cases and conflicting extra columns."""
    benchmark_item = generate_text("item", 30)
    texts = [
        *(generate_text(n, 150) for n in range(20)),
        "12345 67890",
        replace_random_words(generate_text(3, 150), "copy", 1),
        f"{generate_text('leak', 80)} {benchmark_item}",
        f"{generate_text('private', 80)} nobody@mail.example",
    ]
    rows = [(*row, "aa", None, 0) for row in enumerate(texts)]
    rows += [(*row, None, None, None) for row in make_edge_case_rows()]
    make_df(spark, rows, tables.DOCUMENTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, [(1, benchmark_item)], tables.BENCHMARK).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_pipeline_stage_takes_effect(spark, planted):
    docs, dropped_ids = spark.read.parquet(f"{planted}/documents.parquet"), []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, frames.materialize(run_stage(spark, docs, planted))
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_multiset(input_docs[["doc_id"]])
                - to_multiset(docs[["doc_id"]])
            }
        )
    assert dropped_ids[0] >= {20, 9001, 9002, 9003} and dropped_ids[0].isdisjoint(
        [*range(20), 9005]
    )
    assert dropped_ids[1:] == [{21, 9006, 2**63 - 1}, {22}, set()]
    redacted = f"{generate_text('private', 80)} [EMAIL]"
    assert docs.where("doc_id = 23").first() == (
        23,
        redacted,
        "aa",
        None,
        len(redacted),
    )

    decoded_df = corpus_pipeline.run(spark, planted).select("doc_id", "decoded_sha256")
    assert to_multiset(decoded_df) == to_multiset(
        docs.select("doc_id", sha2("text", 256))
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "nulls"])
def test_stages_handle_empty_and_all_null_input(spark, planted, rows):
    docs = make_df(spark, rows, tables.DOCUMENTS)
    counts = [
        run_stage(spark, docs, planted).toArrow().num_rows
        for _, run_stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 4]
