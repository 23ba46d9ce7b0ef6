"""Pre-tokenise text into the pieces that byte-level BPE encodes independently.

Rank files are built for tiktoken, so piece boundaries must follow its definition of letters and digits. The
`regex` package may support a newer Unicode version, whose new characters tiktoken treats as symbols.
"""

import sys
from functools import cache

import regex
import tiktoken

_SYMBOL = "�"
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


class Splitter:
    """Pre-tokeniser that returns all matches of a regex pattern in a text."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        self._additions = _find_unsupported_characters()
        self._as_symbols = dict.fromkeys(map(ord, self._additions), _SYMBOL)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._additions.isdisjoint(text):
            return self._pattern.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(text.translate(self._as_symbols))
        ]


@cache
def _find_unsupported_characters() -> frozenset[str]:
    """Find letters and digits recognised by `regex` but not tiktoken. Without merges, tiktoken returns the matched bytes."""
    alphanumerics = "".join(
        filter(
            regex.compile(_LETTER_OR_DIGIT).match, map(chr, range(sys.maxunicode + 1))
        )
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return frozenset(alphanumerics).difference(
        bytes(encoding.encode_ordinary(alphanumerics)).decode()
    )
