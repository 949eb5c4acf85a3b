"""Pre-tokenize texts into the words within which BPE merges apply.

Boundaries match ``SPLIT_PATTERN``, which GPT-2-style vocabularies expect. They are computed from an
array of character classes, because a Python object per match would cost more than the encoding.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickgauge.llm.common.texts import PackedTexts

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *(*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680),
    *(*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, whose version matches tiktoken's."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points.tolist()))
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
    ):
        classes[code_points[predicate(characters).to_numpy(zero_copy_only=False)]] = (
            char_class
        )
    classes[_WHITE_SPACE] = _SPACE
    return classes


def word_boundary_mask(texts: PackedTexts, classes: np.ndarray) -> np.ndarray:
    """Return a per-byte mask of word starts, with a trailing True for the end of the last text."""
    data = texts.data
    byte_classes = _byte_classes(texts.data, classes)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[texts.offsets] = True
    boundaries = is_text_start.copy()
    boundaries[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_spaces = np.flatnonzero(
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & ~is_text_start[1:-1]
    )
    boundaries[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := data[last_spaces] >> 6 == 2).any():
        last_spaces[is_continuation] -= 1
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(contraction[1:], 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1], boundaries[matches + len(contraction)] = False, True
    return boundaries


def _byte_classes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    byte_classes = classes[data]
    non_ascii = np.flatnonzero(data > 127)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        classes[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return byte_classes
