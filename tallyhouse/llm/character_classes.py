"""Align the Unicode character classes of a split pattern with tiktoken's.

Regex engines may use different Unicode versions. A character that is a letter in one may be
unassigned in the other, which would change word boundaries and produce different tokens.
"""

import sys
from itertools import chain, groupby

import regex

_CLASSES = (r"\p{L}", r"\p{N}")


def all_unicode_characters() -> str:
    """Return all code points encodable in UTF-8, which excludes surrogates."""
    return "".join(map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1))))


def with_tiktoken_classes(pattern: str) -> str:
    """Rewrite ``pattern`` for the ``regex`` module using tiktoken's letter and number classes."""
    # Import lazily: only the tokeniser needs tiktoken, so the other operators load without it.
    import tiktoken

    characters = all_unicode_characters()
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for name in _CLASSES:
        probe = tiktoken.Encoding(
            "", pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_chars = set(bytes(probe.encode_ordinary(characters)).decode())
        if mismatches := tiktoken_chars ^ set(regex.findall(name, characters)):
            pattern = pattern.replace(
                name, f"[{name}~~{_build_character_class(mismatches)}]"
            )
    return f"(?V1){pattern}"


def _build_character_class(characters: set[str]) -> str:
    """Build a class of ranges, guarded by a min/max check that rejects most characters early."""
    code_points = sorted(map(ord, characters))
    runs = groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    ranges = "".join(
        _format_range([code_point for _, code_point in run]) for _, run in runs
    )
    return f"[{_format_range(code_points)}&&[{ranges}]]"


def _format_range(code_points: list[int]) -> str:
    return rf"\U{code_points[0]:08x}-\U{code_points[-1]:08x}"
