"""Tests for exact detection of well-formed PII and bootstrapping more identifiers from context.

All addresses, numbers and handles in this file are synthetic.
"""

from __future__ import annotations

import random

from pyspark.sql.functions import col

from clickgauge.llm.extraction.identifiers import CANDIDATE_KIND
from clickgauge.llm.extraction.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_spans,
)
from clickgauge.operators.skew import BROADCAST_BYTES_SETTING
from clickgauge.session import overridden
from tests.llm import plain
from tests.llm.corpus import to_multiset, make_df, make_edge_case_rows, generate_text


def discovered(
    spark, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> list[str]:
    result = find_personal_data(
        make_df(spark, list(enumerate(texts))), config
    ).collect()
    return sorted(
        r.text[s.start : s.end]
        for r in result
        for s in r.spans
        if s.kind == CANDIDATE_KIND
    )


def test_well_formed_identifiers_match_reference(spark):
    fragments = [
        *(
            "a@mail.example",
            "a.b@c",
            "10.0.0.255",
            "1.2.3.256",
            "0001.02.3.4",
            "+1 (555) 010-0199",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+4111111111119",
            "@",
            ".",
            "-",
            "_",
            "+",
        ),
        *("7", "x", "😀", "é", *[" "] * 4, ", ", "\n"),
    ]
    rng = random.Random(5)
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(600)]
    rows += [*make_edge_case_rows(), rows[39], (None, "b@c.example")]
    rows.append((700, "1 " * 50_000 + "a@b" + ".c" * 9000))
    result = find_personal_data(make_df(spark, rows)).collect()
    actual = [
        (r.doc_id, *(tuple(s) for s in r.spans if s.kind != CANDIDATE_KIND))
        for r in result
    ]
    assert to_multiset(actual) == to_multiset(
        (n, *sorted(plain.find_valid_identifiers(text))) for n, text in rows
    )


def test_bootstrapping_propagates_from_seeds_through_patterns(spark):
    handles = [f"@user_{n}" for n in range(12)]
    texts = [
        *(f"{generate_text(n, 9)} Reach me: person{n}@mail.example" for n in range(60)),
        *(f"{generate_text(handle, 9)} Reach me: {handle}" for handle in handles),
        *(f"{generate_text(handle, 8)} Member card {handle}" for handle in handles),
        "Member card ZX-90210-Q. Elsewhere ZX-90210-Q stands alone",
        # "the" is a low-precision pattern: it precedes ordinary words far more often than seeds.
        *(
            f"{generate_text(n, 3)} the 10.0.0.{n}; the cat, the dog and the bird"
            for n in range(20)
        ),
        "We follow the ISO-8601 standard, version 2024.1",
    ]
    assert discovered(spark, texts, BootstrapConfig(rounds=1)) == sorted(handles * 2)
    with overridden(spark, {BROADCAST_BYTES_SETTING: "0"}):
        assert discovered(spark, texts) == sorted(handles * 2 + ["ZX-90210-Q"] * 2)


def test_label_yields_seeds_only_with_corpus_support(spark):
    passwords = [f"hunter{n}" for n in range(12)]
    texts = [
        *(f'{generate_text(word, 9)} PASSWORD = "{word}"' for word in passwords),
        *(
            f"{generate_text(word, 8)} Sign in with {word}"
            for word in [*passwords, "sesame42"]
        ),
        *(f"The token word2vec{n} is a token like any token here" for n in range(12)),
    ]
    assert discovered(spark, texts) == sorted([*passwords * 2, "sesame42"])


def test_redacts_detected_spans(spark):
    cases = {
        "😀 a@b.example, 10.0.0.1 or +1 555 010 0199.": "😀 [EMAIL], [IP] or [PHONE].",
        "root@10.0.0.1": "[EMAIL]",
        "a" * 300_000 + " " + "7" * 300_000: "a" * 300_000 + " " + "7" * 300_000,
        "": "",
        None: None,
    }
    result = find_personal_data(make_df(spark, list(enumerate(cases))))
    assert (
        dict(result.select("text", redact_spans(col("text"), col("spans"))).collect())
        == cases
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_df(spark, [])).collect() == []
