"""Derive the trigrams a text must contain to match a regular expression (based on Cox, 2012).

A query is in disjunctive normal form: a set of clauses, each a set of lower-case ASCII trigrams. A text can match only
if it contains every trigram of at least one clause. Unsupported syntax adds no constraint, so a query may produce false
positives but never false negatives.
"""

import re
from collections.abc import Iterable
from re import _constants as syntax
from re import _parser

Query = frozenset[frozenset[str]]

MATCH_ALL: Query = frozenset({frozenset()})

_MAX_CLASS = 8
_MAX_ALTERNATIVES = 64

_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)

# Patterns run in Java, which parses these differently from Python: nested character classes, \v and octal escapes.
_JAVA_ONLY = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]")


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies once lower-cased, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _or_query(clauses: Iterable[frozenset[str]]) -> Query:
    """Return the disjunction of the clauses, dropping any that is a strict superset of another."""
    clauses = set(clauses)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_query(left: Query, right: Query) -> Query:
    """Return the conjunction of two queries, or the smaller query if the result would have too many clauses."""
    if len(left) * len(right) > _MAX_ALTERNATIVES and MATCH_ALL not in (left, right):
        return min(left, right, key=len)
    return _or_query(
        left_clause | right_clause for left_clause in left for right_clause in right
    )


def _literals_query(literals: set[str]) -> Query:
    return _or_query(
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _sequence_query(nodes: Iterable[tuple]) -> Query:
    """Build the query for a node sequence. Small adjacent literal sets are concatenated, as trigrams can span nodes."""
    query, literals = MATCH_ALL, {""}
    for node in nodes:
        node_literals = _expand_literals(node)
        if concatenated := _cross_concat(literals, node_literals):
            literals = concatenated
        else:
            query = _and_query(
                _and_query(query, _literals_query(literals)), _subpattern_query(node)
            )
            literals = node_literals or {""}
    return _and_query(query, _literals_query(literals))


def _subpattern_query(node: tuple) -> Query:
    match node:
        case syntax.SUBPATTERN, (*_, subpattern):
            return _sequence_query(subpattern)
        case syntax.BRANCH, (_, branches):
            return _or_query(
                clause for branch in branches for clause in _sequence_query(branch)
            )
        case opcode, (min_repeats, _, subpattern) if opcode in _REPEATS and min_repeats:
            return _sequence_query(subpattern)
    return MATCH_ALL


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_ALTERNATIVES:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _expand_alternatives(sequences: Iterable[Iterable[tuple]]) -> set[str] | None:
    all_literals = set()
    for nodes in sequences:
        literals = {""}
        for node in nodes:
            literals = _cross_concat(literals, _expand_literals(node))
        if literals is None:
            return None
        all_literals |= literals
    return all_literals


def _expand_literals(node: tuple) -> set[str] | None:
    """Return all strings the node can match, lower-cased, or None if they are not a small ASCII-only set."""
    match node:
        case syntax.LITERAL, code if code < 0x80:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_CLASS:
            return _expand_alternatives(
                [(syntax.LITERAL, code)] for code in range(low, high + 1)
            )
        case syntax.IN, members if len(members) <= _MAX_CLASS:
            return _expand_alternatives([member] for member in members)
        case syntax.SUBPATTERN, (*_, subpattern):
            return _expand_alternatives([subpattern])
        case syntax.BRANCH, (_, branches):
            return _expand_alternatives(branches)
        case opcode, _ if opcode in _ZERO_WIDTH:
            return {""}
        case opcode, (min_repeats, max_repeats, subpattern) if (
            opcode in _REPEATS and max_repeats <= _MAX_CLASS
        ):
            return _expand_alternatives(
                [*subpattern] * count for count in range(min_repeats, max_repeats + 1)
            )
    return None
