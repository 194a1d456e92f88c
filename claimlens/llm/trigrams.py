"""Which trigrams a text must hold to match a regular expression."""

from __future__ import annotations

from itertools import product
from re import _constants as sre
from re import _parser as parser

#: One way to match is a set of trigrams that all occur; a clause lists the ways,
#: and a text that matches satisfies every clause.
Clause = frozenset[frozenset[str]]

#: More spellings of one stretch than this are not followed.
SPELLINGS = 32


def required_trigrams(pattern: str) -> list[Clause]:
    """Clauses over the trigrams of lower-cased texts; empty if nothing is mandatory."""
    clauses: list[Clause] = []
    _read(parser.parse(pattern), {""}, clauses)
    return list(dict.fromkeys(clauses))


def _close(stretch: set[str], clauses: list[Clause]) -> set[str]:
    """End a stretch of known spellings and note what it demands."""
    ways = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in stretch}
    if all(ways):  # a way that asks for more than another one adds nothing
        clauses.append(frozenset(w for w in ways if not any(other < w for other in ways)))
    return {""}


def _read(items, stretch: set[str], clauses: list[Clause]) -> None:
    for item in items:
        spellings = _spellings([item])
        if spellings is not None and len(stretch) * len(spellings) <= SPELLINGS:
            stretch = {a + b for a, b in product(stretch, spellings)}
            continue
        stretch = _close(stretch, clauses)
        kind, value = item
        if spellings is not None:
            stretch = spellings
        elif kind is sre.SUBPATTERN:
            _read(value[-1], {""}, clauses)
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0] > 0:
            _read(value[2], {""}, clauses)
    _close(stretch, clauses)


def _spellings(items) -> set[str] | None:
    """All strings that the items match, or None if there are too many to list."""
    found = {""}
    for kind, value in items:
        if kind is sre.LITERAL:
            own = {chr(value)}
        elif kind is sre.AT:
            own = {""}
        elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            own = {chr(v) for _, v in value}
        elif kind is sre.SUBPATTERN:
            own = _spellings(value[-1])
        elif kind is sre.BRANCH:
            branches = [_spellings(b) for b in value[1]]
            own = None if None in branches else set().union(*branches)
        elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] <= 3:
            once = _spellings(value[2])
            own = None if once is None else {
                "".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
        else:
            own = None
        if own is None or len(found) * len(own) > SPELLINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found
