"""Boolean trigram queries derived from regular expressions, and an index that answers them.

A text can match a pattern only if it holds certain runs of three letters.
``trigram_query`` reads them off the parsed pattern: a query is a list of
alternatives, each a set of trigrams that must all occur.  ``TrigramIndex``
keeps, for the trigrams that some query asks for, the texts in which each
occurs, and intersects these postings.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np

#: Alternatives that a query may have; beyond these, the part of the pattern is taken as unknown.
MOST_ALTERNATIVES = 64

#: A piece of a pattern: the strings that it can stand for, or None if they are too many to list.
Strings = set[str] | None


def _strings(op, value) -> Strings:
    """All strings that one item of a parsed pattern matches, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return {chr(value)}
    if name == "IN" and all(str(o) == "LITERAL" for o, _ in value) and len(value) <= 4:
        return {chr(v) for _, v in value}
    if name == "SUBPATTERN":
        return _sequence_strings(value[3])
    if name == "BRANCH":
        parts = [_sequence_strings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if name in ("MAX_REPEAT", "MIN_REPEAT") and value[1] <= 4:
        inner = _sequence_strings(value[2])
        if inner is not None and len(inner) ** int(value[1]) <= MOST_ALTERNATIVES:
            return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(inner, repeat=n)}
    return None


def _sequence_strings(items) -> Strings:
    found = {""}
    for op, value in items:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which any match holds whole; None if no trigram is certain.

    The pattern is cut into its longest stretches with few possible strings.
    The stretch whose alternatives all have trigrams, and the most of them,
    gives the query.  Letters count as lower case, so the query holds for
    patterns that ignore case as well.
    """
    best: list[frozenset[str]] | None = None
    run = {""}

    def close() -> None:
        nonlocal best
        query = [frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run]
        if all(query) and (best is None or min(map(len, query)) > min(map(len, best))):
            best = query

    for op, value in re._parser.parse(pattern):
        more = _strings(op, value)
        if more is None or len(run) * len(more) > MOST_ALTERNATIVES:
            close()
            run = {""} if more is None else more
            if more is None and str(op) == "SUBPATTERN":  # a group whose inner part may be certain all the same
                inner = trigram_query_of(value[3])
                if inner and (best is None or min(map(len, inner)) > min(map(len, best))):
                    best = inner
        else:
            run = {a + b for a in run for b in more}
    close()
    return best


def trigram_query_of(items) -> list[frozenset[str]] | None:
    """Query of a group without alternatives: that of its longest certain stretch."""
    best = None
    run = {""}
    for op, value in [*items, ("END", None)]:
        more = _strings(op, value)
        if more is not None and len(run) * len(more) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in more}
            continue
        query = [frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in run]
        if all(query) and (best is None or min(map(len, query)) > min(map(len, best))):
            best = query
        run = more or {""}
    return best


class TrigramIndex:
    """Postings of a block of texts for a fixed set of trigrams of ASCII characters."""

    def __init__(self, trigrams: set[str]) -> None:
        self.codes = np.array(sorted(self._code(t) for t in trigrams), np.int64)
        self.slots = np.zeros(1 << 21, np.int16)  # three characters of seven bits
        self.slots[self.codes] = np.arange(1, len(self.codes) + 1)
        fold = np.arange(256, dtype=np.int32)
        fold[ord("A") : ord("Z") + 1] += 32
        fold[128:] = 0
        self.fold = fold
        self.postings: dict[int, np.ndarray] = {}

    @staticmethod
    def _code(trigram: str) -> int:
        a, b, c = trigram.encode("ascii")
        return a << 14 | b << 7 | c

    def load(self, data: np.ndarray, ends: np.ndarray) -> None:
        """Index a block: the UTF-8 bytes of its texts and their offsets."""
        folded = self.fold[data]
        found = self.slots[(folded[:-2] << 14) | (folded[1:-1] << 7) | folded[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found)
        row = np.searchsorted(ends, at, "right") - 1
        inside = at + 3 <= ends[row + 1]
        slot, row = found[at[inside]], row[inside]
        self.postings = {int(s): np.unique(row[slot == s]) for s in np.unique(slot)}

    def rows(self, query: list[frozenset[str]]) -> np.ndarray:
        """Texts that hold all the trigrams of some alternative."""
        answers = []
        for trigrams in query:
            lists = sorted((self.postings.get(int(self.slots[self._code(t)]), np.zeros(0, np.int64)) for t in trigrams), key=len)
            held = lists[0]
            for more in lists[1:]:
                held = held[np.isin(held, more, assume_unique=True)]
            answers.append(held)
        return np.unique(np.concatenate(answers))
