"""SQL helpers for words and lines, and pass-through column handling shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crossweave.functions.sql import quoted

# A word is a maximal run of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STASH_PREFIX = "aside_"


def sanitize_text_sql(text: str) -> str:
    """Return SQL that makes `text` safe for Python code: null becomes empty and invalid UTF-8 is replaced."""
    return f"make_valid_utf8(coalesce(string({text}), ''))"


def words_sql(text: str) -> str:
    """Return SQL that splits `text` into words. Null input gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def word_count_sql(text: str) -> str:
    return f"bigint(regexp_count(coalesce({text}, ''), r'{WORD_PATTERN}'))"


def lines_sql(text: str) -> str:
    """Return SQL that splits `text` into lines on line feeds only. Null input gives null."""
    return f"split({text}, '\\n')"


def has_word_sql(text: str) -> str:
    """Return a SQL predicate for whether `text` has a word. Checking the first character usually skips the regex."""
    return f"(ascii({text}) > 32 OR {text} RLIKE r'{WORD_PATTERN}')"


def digest_sql(value: str) -> list[str]:
    """Return SQL for `digest` and `digest2`, a 128-bit hash of `value` for use as a join or grouping key."""
    return [f"xxhash64({value}) AS digest", f"xxhash64(1, {value}) AS digest2"]


def build_phrase_regex(phrases: Sequence[str]) -> str:
    """Build a regular expression that matches any of `phrases` literally."""
    escaped = (
        "".join(c if c.isalnum() else f"\\{c}" for c in phrase) for phrase in phrases
    )
    return f"(?:{'|'.join(escaped)})" if phrases else "(?!)"


def let_binding_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns from SQL `expressions`, evaluating each exactly once per row.

    The optimizer may inline a projected expression into every filter and lambda that uses it,
    where it would run once per array element. It never inlines a generator's output.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def stash_columns(rows: DataFrame, **columns: str) -> DataFrame:
    """Prefix all columns of `rows` to avoid name collisions, and add the given `columns` under their aliases."""
    aliased = (f"{quoted(column)} AS {name}" for name, column in columns.items())
    return rows.selectExpr(
        *(f"{quoted(name)} AS {quoted(_STASH_PREFIX + name)}" for name in rows.columns),
        *aliased,
    )


def stashed_columns_sql(rows: DataFrame) -> list[str]:
    """Return the quoted names of the stashed columns."""
    return [quoted(name) for name in rows.columns if name.startswith(_STASH_PREFIX)]


def restore_columns(rows: DataFrame, results: dict[str, str]) -> DataFrame:
    """Restore the stashed columns and append the SQL `results`. A result replaces any column with the same name."""
    names = (
        name.removeprefix(_STASH_PREFIX)
        for name in rows.columns
        if name.startswith(_STASH_PREFIX)
    )
    expressions = [
        *((name, quoted(_STASH_PREFIX + name)) for name in names),
        *results.items(),
    ]
    return rows.selectExpr(
        *{
            name.lower(): f"{sql} AS {quoted(name)}" for name, sql in expressions
        }.values()
    )


def row_hash_sql(rows: DataFrame, seed: int = 0) -> str:
    """Return SQL for a seeded hash of the stashed columns. Maps cannot be hashed, so they are cast to strings."""
    dtypes = {quoted(name): dtype for name, dtype in rows.dtypes}
    expressions = (
        f"string({name})" if "map<" in dtypes[name] else name
        for name in stashed_columns_sql(rows)
    )
    return f"xxhash64({seed}, {', '.join(expressions)})"
