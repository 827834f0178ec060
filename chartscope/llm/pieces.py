"""Byte-level BPE of whole texts through a memory of pieces between blanks.

The split pattern of these tokenizers never matches across the change from a visible
character to white space, so a text may be cut there and its parts encoded on their own.
Words recur, so each worker encodes a piece once and then only looks it up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from chartscope.llm.corpus import slices

# White space as Unicode defines it, which is what \\s means to the tokenizer libraries.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")


class PieceMemory:
    """Encodes texts with ``encode``, which turns new pieces into their ids as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.parts: dict[str, bytes] = {}
        self.after_blank: dict[str, bytes] = {}  # by the piece without its one leading blank

    def _learn(self, memory: dict[str, bytes], new: set[str], lead: str) -> None:
        names = list(new)
        memory.update(zip(names, self.encode([lead + x for x in names])))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, concatenated in the byte form that ``encode`` gives."""
        out: list[bytes] = []
        for start, stop in slices(texts):
            if len(self.parts) + len(self.after_blank) > self.limit:
                self.parts.clear()
                self.after_blank.clear()
            out += self._slice(texts[start:stop])
        return out

    def _slice(self, texts: list[str]) -> list[bytes]:
        cut, new_parts, new_after = [], set(), set()
        for text in texts:
            head, *rest = text.split(" ")
            fresh = set(rest).difference(self.after_blank)
            # A piece that is empty or has other white space at an end belongs to a longer
            # run of white space; such a text is cut by the pattern instead.
            if head[-1:].isspace() or not all(x and not x[0].isspace() and not x[-1].isspace() for x in fresh):
                parts = PART.findall(text)
                new_parts.update(set(parts).difference(self.parts))
                cut.append((parts, None))
            else:
                new_after |= fresh
                if head and head not in self.parts:
                    new_parts.add(head)
                cut.append(([head] if head else [], rest))
        self._learn(self.parts, new_parts, "")
        self._learn(self.after_blank, new_after, " ")
        part, after = self.parts.__getitem__, self.after_blank.__getitem__
        return [b"".join(map(part, parts)) + (b"".join(map(after, rest)) if rest else b"")
                for parts, rest in cut]
