"""Predicates of report filters.

Two families, as a search index treats a text field:

* exact predicates (``keyword_in``) compare the stored text as it is;
* analysed predicates (``phrase_match``, ``token_match``) lower-case the text
  and split it into tokens - maximal runs of letters, digits and underscore.
  Hyphens and commas split tokens, underscores do not, and ``*`` is plain
  punctuation, not a wildcard: ``*KYC-AUTH*`` is the phrase ``kyc auth`` and
  does not match ``EKYC-AUTH``.

Negations keep rows that lack the field (``exclude``).
"""

from __future__ import annotations

from collections.abc import Sequence

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of letters, digits or underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: str | Column) -> Column:
    """Lower-cased tokens of a text column (null stays null)."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(TOKEN_PATTERN), 0)


def phrase_tokens(text: str) -> list[str]:
    """Tokens of a literal phrase, computed once on the driver."""
    return regex.findall(TOKEN_PATTERN, text.lower())


def keyword_in(c: str | Column, values: str | Sequence[str]) -> Column:
    """Exact, case-sensitive match on one value or a list."""
    if isinstance(values, str):
        return _c(c) == F.lit(values)
    return _c(c).isin(list(values))


def phrase_match(c: str | Column, phrase: str) -> Column:
    """The text's tokens contain the phrase's tokens consecutively.

    Tokens never contain spaces, so joining them with single spaces and
    padding both sides turns the test into one substring search.
    """
    want = phrase_tokens(phrase)
    if not want:
        return F.lit(False)
    joined = F.concat(F.lit(" "), F.array_join(tokens(c), " "), F.lit(" "))
    return F.contains(joined, F.lit(" " + " ".join(want) + " "))


def token_match(c: str | Column, text: str) -> Column:
    """Unquoted query ``field : text``: any token of the text may match."""
    want = phrase_tokens(text)
    return F.arrays_overlap(tokens(c), F.array(*[F.lit(t) for t in want])) if want else F.lit(False)


def has_token(c: str | Column, token: str) -> Column:
    """The text contains ``token`` as one whole token."""
    return F.array_contains(tokens(c), F.lit(token.lower()))


def exclude(predicate: Column) -> Column:
    """Negation that keeps rows where the predicate is unknown (field missing)."""
    return ~F.coalesce(predicate, F.lit(False))


def any_of(predicates: Sequence[Column]) -> Column:
    """Disjunction of predicates."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out


def all_of(predicates: Sequence[Column]) -> Column:
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def time_range(c: str | Column, start: Column | None = None, end: Column | None = None) -> Column:
    """Closed time range on the time field; an open side is unbounded."""
    conds = []
    if start is not None:
        conds.append(_c(c) >= start)
    if end is not None:
        conds.append(_c(c) <= end)
    return all_of(conds) if conds else F.lit(True)


def relative_start(now: Column, days: int, round_to_day: bool = False) -> Column:
    """``now - N days``, optionally rounded down to the start of that UTC day (``now-Nd/d``)."""
    t = now - F.make_interval(days=F.lit(days))
    return F.date_trunc("day", t) if round_to_day else t
