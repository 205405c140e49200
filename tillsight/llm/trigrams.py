"""Boolean trigram queries that any match of a regular expression must satisfy.

A query is a set of clauses, of which one has to hold; a clause is a set of
trigrams in lower case that a text must all contain. The empty clause always
holds: its expression has no mandatory trigram and every text must be scanned.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

Query = frozenset[frozenset[str]]

ANY: Query = frozenset([frozenset()])
MAX_ALTERNATIVES = 64
MAX_CLASS = 8


def trigrams_of(text: str) -> frozenset[str]:
    """Trigrams that cover ``text``: each third one and the last."""
    starts = {*range(0, len(text) - 2, 3), len(text) - 3} if len(text) >= 3 else ()
    return frozenset(text[i : i + 3] for i in starts)


def simplify(clauses) -> Query:
    """Without clauses that another one makes needless; everything, if there are too many."""
    clauses = set(clauses)
    kept = frozenset(c for c in clauses if not any(other < c for other in clauses))
    return kept if len(kept) <= MAX_ALTERNATIVES else ANY


def both(left: Query, right: Query) -> Query:
    return simplify(a | b for a, b in product(left, right))


def strings_of(node) -> set[str] | None:
    """All strings that a node of the parsed expression stands for, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and len(value) <= MAX_CLASS and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return strings_of_all(value[-1])
    if kind is op.BRANCH:
        parts = [strings_of_all(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = strings_of_all(value[2])
        return None if inner is None else inner | {""}
    return {""} if kind is op.AT else None


def strings_of_all(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        part = strings_of(node)
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def query_of_strings(strings: set[str]) -> Query:
    """One of ``strings`` occurs; those that hold another one add nothing."""
    return simplify(trigrams_of(s) for s in strings if not any(other != s and other in s for other in strings))


def query_of(nodes) -> Query:
    query, run = ANY, {""}
    for node in nodes:
        part = strings_of(node)
        if part is not None and len(run) * len(part) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, part)}
            continue
        query, run = both(query, query_of_strings(run)), {""}
        kind, value = node
        if kind is op.SUBPATTERN:
            query = both(query, query_of(value[-1]))
        elif kind is op.BRANCH:
            query = both(query, simplify(c for branch in value[1] for c in query_of(branch)))
        elif kind is op.MAX_REPEAT and value[0] >= 1:
            query = both(query, query_of(value[2]))
    return both(query, query_of_strings(run))


def trigram_query(regex: str) -> Query:
    """The trigram query of ``regex``; letters count in either case."""
    return query_of(_parser.parse(regex))
