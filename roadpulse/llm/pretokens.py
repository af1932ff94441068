"""Batch pre-tokenization for byte-level BPE, which encodes each pre-token independently.

The default split pattern depends only on the category of a character and its neighbours, so it is
vectorized over the whole batch. Custom patterns fall back to regex matching on each text.
"""

from collections.abc import Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from roadpulse.llm.batches import offsets

# Standard byte-level BPE split: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_MARK, _LETTER, _NUMBER, _SPACE = range(4)

# Letters and numbers added after Unicode 16, the version tiktoken uses.
# They are classified as _MARK so that token ids match tiktoken's.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def split(
    texts: Sequence[str], pattern: str = SPLIT_PATTERN
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of all pre-tokens and each text's offsets into that array."""
    if pattern != SPLIT_PATTERN:
        matches = [
            [match[0] for match in regex.finditer(pattern, text)] for text in texts
        ]
        return pa.array(chain.from_iterable(matches), pa.binary()), offsets(
            [*map(len, matches)]
        )

    joined = "".join(texts)
    text_offsets = offsets([*map(len, texts)])
    split_offsets = _find_split_offsets(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), text_offsets
    )
    data = joined.encode()
    char_starts = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(char_starts[split_offsets].astype(np.int64)),
        pa.py_buffer(data),
    ]
    pretokens = pa.Array.from_buffers(
        pa.large_binary(), len(split_offsets) - 1, buffers
    )
    return pretokens, np.searchsorted(split_offsets, text_offsets)


def _find_split_offsets(
    code_points: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the ``SPLIT_PATTERN`` match boundaries in texts delimited by ``text_offsets``."""
    categories = _code_point_categories().take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, dtype=bool)
    is_text_boundary[text_offsets] = True

    is_split = is_text_boundary.copy()
    is_split[1:-1] |= categories[1:] != categories[:-1]
    # Split off the last character of a whitespace run. If it is a space, it prefixes the next token.
    is_last_space = (
        (categories[:-1] == _SPACE)
        & (categories[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_split[:-2] |= is_last_space
    is_split[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes + 1
        for letter in suffix:
            positions = positions[~is_text_boundary[positions]]
            positions = positions[code_points[positions] == ord(letter)] + 1
        is_split[positions - len(suffix)], is_split[positions] = False, True
    return np.flatnonzero(is_split)


@cache
def _code_point_categories() -> np.ndarray:
    """Build a lookup table from code point to character category."""
    code_points = np.arange(0x110000, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    categories = np.full(len(code_points), _MARK, dtype=np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            categories[slice(*match.span())] = category
    for hex_range in _NEWER_UNICODE_RANGES.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        categories[bounds[0] : bounds[-1] + 1] = _MARK
    return categories
