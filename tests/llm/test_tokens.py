"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgauge.llm.common.texts import PackedTexts
from clickgauge.llm.extraction.merge_replay import Vocabulary
from clickgauge.llm.extraction.splitting import (
    SPLIT_PATTERN,
    character_classes,
    word_boundary_mask,
)
from clickgauge.llm.extraction.tokens import decode_ids, encode_texts
from clickgauge.llm.queries import multilingual_vocabulary
from tests.llm.corpus import SYLLABLES, make_df, make_edge_case_rows, generate_text

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return multilingual_vocabulary()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=30
    ),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, words):
    custom_vocabulary = Vocabulary(
        {t: n for n, t in enumerate(SINGLE_BYTES + [t.encode() for t in tokens])}
    )
    actual = custom_vocabulary.encode_words(pa.array(words)).to_pylist()
    assert actual == list(map(make_reference_encoder(custom_vocabulary), words))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.text(st.sampled_from("'''  \n\xa0\u2028strelldé日1².😀"), max_size=20))
)
def test_word_boundaries_match_split_pattern(raw_texts):
    texts = PackedTexts.of(pa.array(raw_texts, pa.string()))
    starts = np.flatnonzero(word_boundary_mask(texts, character_classes()))
    words = [
        texts.data[start:end].tobytes().decode() for start, end in pairwise(starts)
    ]
    assert words == [
        word for text in raw_texts for word in regex.findall(SPLIT_PATTERN, text)
    ]


def test_encode_decode_round_trip(spark, vocabulary):
    characters = [chr(n) for n in range(sys.maxunicode) if not 0xD800 <= n < 0xE000]
    texts = [
        *(generate_text(1, 500, language) for language in SYLLABLES),
        "It's 2024; we'll see <|endoftext|> they'RE   spaced \n\n\n  out\t ",
        *(unit * 3001 for unit in ("a", ".", " ", "-", "ha", "0", "\n")),
        *(
            " ".join(f"a{c}'s 1{c}  {c}" for c in characters[n:0x34000:8])
            for n in range(8)
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    encoded_df = encode_texts(make_df(spark, rows), vocabulary, shard_bytes=5000)
    result = decode_ids(encoded_df, vocabulary).collect()
    encode = make_reference_encoder(vocabulary)
    assert len(result) == len(rows)
    assert [row.doc_id for row in result if row.ids != encode(row.text or "")] == []
    assert [
        row.doc_id for row in result if row.decoded != (row.text or "").encode()
    ] == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = [[0], [], None, [0, None], [0, -1], [10**6]]
    result = decode_ids(
        make_df(spark, list(enumerate(id_lists)), "n int, ids array<int>"), vocabulary
    )
    assert [row.decoded for row in result.orderBy("n").collect()] == [
        b"!",
        b"",
        *[None] * 4,
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        decode_ids(encode_texts(make_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    assert encode_texts(make_df(spark, [(1, None)]), vocabulary).first().ids == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})
