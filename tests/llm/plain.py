"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby, product

Rows = list[tuple[int | None, str | None]]

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def covered(flags: list[bool], width: int, length: int) -> list[bool]:
    """Return a mask of the positions covered by at least one flagged window."""
    mask, window_end = [], 0
    for i in range(length):
        window_end = i + width if i < len(flags) and flags[i] else window_end
        mask.append(i < window_end)
    return mask


def without_repeated_bytes(rows: Rows, length: int) -> list[tuple]:
    """Return (doc_id, byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        window for text in texts for window in sliding_windows(text, length)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = covered(
            [counts[w] > 1 for w in sliding_windows(text, length)], length, len(text)
        )
        remaining = bytes(byte for byte, is_dup in zip(text, mask) if not is_dup)
        result.append(
            (doc_id, len(text), sum(is_dup for is_dup, _ in groupby(mask)), remaining)
        )
    return result


def without_repeated_passages(rows: Rows, width: int) -> list[tuple]:
    """Return (doc_id, word count, deduplicated text) for each row."""
    doc_ids_by_window = defaultdict(list)
    for doc_id, text in rows:
        for window in (
            sliding_windows(tuple(split_words(text)), width)
            if doc_id is not None
            else ()
        ):
            doc_ids_by_window[window].append(doc_id)
    min_doc_ids = {window: min(ids) for window, ids in doc_ids_by_window.items()}
    result = []
    for doc_id, text in rows:
        words = tuple(split_words(text))
        flags = [
            doc_id is not None and min_doc_ids[w] < doc_id
            for w in sliding_windows(words, width)
        ]
        remaining = [
            word
            for word, is_dup in zip(words, covered(flags, width, len(words)))
            if not is_dup
        ]
        result.append((doc_id, len(words), " ".join(remaining)))
    return result


def shingles_of(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def find_near_duplicate_groups(rows: Rows) -> list[tuple]:
    """Compare all pairs and return (doc_id, shingle count, component id, kept) for each row."""
    shingles = [shingles_of(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    candidates = [
        i for i, (doc_id, _) in enumerate(rows) if shingles[i] and doc_id is not None
    ]
    for i, j in combinations(candidates, 2):
        overlap = len(shingles[i] & shingles[j])
        if 100 * overlap >= 75 * (len(shingles[i]) + len(shingles[j]) - overlap):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    min_ids = [min(rows[member][0] for member in component) for component in components]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingles, min_ids)
    ]


def find_greedy_tiles(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        pairs = [*zip(pattern[pattern_pos:], text[text_pos:]), (None, None)]
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while pattern and text:
        starts = product(range(len(pattern)), range(len(text)))
        matches = [(*pair, match_length(*pair)) for pair in starts]
        pattern_pos, text_pos, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            break
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
        tiles.append((pattern_pos, text_pos, length))
    return tiles


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(sliding_windows(words, 3))
    repeated = covered(
        [counts[w] > 1 for w in sliding_windows(words, 3)], 3, len(words)
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def find_valid_identifiers(text: str | None) -> list[tuple[int, int, str]]:
    """Return valid PII matches as (start, end, kind), ordered by kind and then by start."""
    return [
        (match.start(), match.end(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
