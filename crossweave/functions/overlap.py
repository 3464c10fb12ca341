"""Substring containment predicates with optional wildcards.

Containment follows SQL's `text LIKE '%' || pattern || '%'`: `_` matches any single character and `%`
matches any sequence of characters. Backslashes are literal, and whitespace is not trimmed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from crossweave.functions.sql import quoted

CaseFoldMode = Literal["ascii", "unicode"]


def casefold_sql(text: str, case: CaseFoldMode) -> str:
    """Return SQL that lowercases the ASCII or all Unicode letters in `text`. Empty strings become null."""
    null_if_empty = f"CASE WHEN {text} != '' THEN {text} END"
    if case == "ascii":
        return f"translate({null_if_empty}, '{ascii_uppercase}', '{ascii_lowercase}')"
    if case == "unicode":
        return f"lower({null_if_empty})"
    raise ValueError(f"case must be 'ascii' or 'unicode', not {case!r}")


def contains_sql(text: str, pattern: str, wildcards: bool) -> str:
    """Return a SQL predicate for whether `text` contains `pattern`. Both must already be case-folded.

    Only patterns with a `_` or an inner `%` incur the cost of a regex. Its atomic groups prevent
    backtracking, whereas `LIKE` would take time exponential in the number of `%` wildcards.
    """
    if not wildcards:
        return f"contains({text}, {pattern})"
    trimmed = f"btrim({pattern}, '%')"
    escaped = rf"regexp_replace({trimmed}, r'[\\.\[\]{{}}()*+?^$|]', r'\\$0')"
    regex = rf"concat(r'(?s)\A(?>.*?', replace(replace({escaped}, '_', '.'), '%', ')(?>.*?'), ')')"
    return f"""CASE WHEN contains({pattern}, '_') OR contains({trimmed}, '%')
                    THEN regexp_like({text}, {regex})
                    ELSE contains({text}, {trimmed}) END"""


def overlaps_sql(first: str, second: str, wildcards: bool) -> str:
    """Return a SQL predicate for whether either of two case-folded texts contains the other."""
    return f"({contains_sql(first, second, wildcards)} OR {contains_sql(second, first, wildcards)})"


def contains_either(
    first: str, second: str, wildcards: bool = True, case: CaseFoldMode = "ascii"
) -> Column:
    """Return whether either of two named columns contains the other, or false if either is null or empty."""
    condition = overlaps_sql(
        casefold_sql(quoted(first), case), casefold_sql(quoted(second), case), wildcards
    )
    return expr(f"coalesce({condition}, false)")
