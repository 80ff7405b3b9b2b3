"""Cut texts into the pre-tokens of byte-level vocabularies, over whole arrays of characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = range(4)

#: The table of character_kinds, once a process has made it.
KINDS: list[np.ndarray] = []


def character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    if KINDS:
        return KINDS[0]
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start():found.end()] = kind
    KINDS.append(kinds)
    return kinds


def token_starts(text: str) -> np.ndarray:
    """Where the pre-tokens of a non-empty text start.

    A pre-token is a contraction ('s 't 're 've 'm 'll 'd), a run of letters,
    of numbers or of other signs, each with one space before it if there is
    one, or a run of white space, which leaves its last character to what follows.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = character_kinds()[chars]
    start = np.append(True, kind[1:] != kind[:-1])
    space = kind == SPACE
    last = np.append(space[:-1] & ~space[1:], False)
    start |= last
    start[np.flatnonzero(last & (chars == 32)) + 1] = False
    quotes = np.flatnonzero((chars == 39) & start)
    if len(quotes):
        for q in quotes.tolist():
            after = text[q + 1:q + 3]
            size = 2 if after[:1] in ("s", "t", "m", "d") else 3 if after in ("re", "ve", "ll") else 0
            if size:
                start[q + 1] = False
                if q + size < len(start):
                    start[q + size] = True
    return np.flatnonzero(start)


def pretokens(text: str) -> Iterator[str]:
    """The pre-tokens of a text, in order; together they are the text."""
    if not text:
        return iter(())
    cuts = token_starts(text).tolist()
    return (text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True))


class Numbering(dict):
    """Gives every new key the next number, from 0."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def byte_of_sign() -> dict[str, int]:
    """The byte behind each printable sign with which byte-level vocabularies spell it.

    Printable Latin-1 bytes stand for themselves, the others for the signs from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
