"""Extract the trigrams a text must contain to match a regular expression (Cox, 2012).

Queries run against lowercased text, so they are valid whether or not the pattern ignores case.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

# A subpattern that can match more strings than this is treated as matching anything.
_MAX_EXACT_STRINGS = 16
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }


MATCH_ALL = Query(True, ())
ExactStrings = frozenset[str] | None


def trigram_query(pattern: str) -> Query:
    """Return a query every matching text satisfies, or ``MATCH_ALL`` if no trigram is required."""
    # Java parses brackets and ampersands in a character class as set operations; Python does not.
    if re.search(r"\[[^\]]*(\[|&&)|\\v|\\0", pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(_parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _exact_strings_query(exact_strings: frozenset[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(exact_strings)
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> tuple[ExactStrings, Query]:
    """Return the strings a node sequence matches (None if too many or unknown) and its query."""
    required, current_strings = [], frozenset([""])
    for node in nodes:
        exact_strings, query = _analyse_node(*node)
        if (
            exact_strings
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = frozenset(
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            )
        else:
            required += [_exact_strings_query(current_strings), query]
            current_strings = exact_strings or frozenset([""])
    return None if required else current_strings, _all_of(
        [*required, _exact_strings_query(current_strings)]
    )


def _analyse_node(opcode: int, argument) -> tuple[ExactStrings, Query]:
    if opcode == op.LITERAL:
        return _expand_char_class([(opcode, argument)]), MATCH_ALL
    if opcode == op.IN:
        return _expand_char_class(argument), MATCH_ALL
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return frozenset([""]), MATCH_ALL
    if opcode == op.SUBPATTERN:
        return _analyse_sequence(argument[-1])
    if opcode == op.BRANCH:
        exact_strings, queries = zip(*map(_analyse_sequence, argument[-1]))
        return (
            frozenset().union(*exact_strings) if all(exact_strings) else None
        ), _any_of(queries)
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        exact_strings, query = _analyse_sequence(body)
        if min_repeats:
            return None, query
        return (
            exact_strings | {""} if exact_strings and max_repeats == 1 else None
        ), MATCH_ALL
    return None, MATCH_ALL


def _expand_char_class(members: list[tuple]) -> ExactStrings:
    """Expand a small ASCII character class to lowercase characters; return None for any other."""
    code_points = []
    for opcode, argument in members:
        if opcode not in (op.LITERAL, op.RANGE):
            return None
        low, high = (argument, argument) if opcode == op.LITERAL else argument
        if high > 127:
            return None
        code_points += range(low, high + 1)
    characters = frozenset(chr(code_point).lower() for code_point in code_points)
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else None
