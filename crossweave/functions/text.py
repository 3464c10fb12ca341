"""Name normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    when,
)
from pyspark.sql.types import StringType

from crossweave.functions.sql import quoted
from crossweave.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def clean_name_sql(text: str) -> str:
    """Return SQL that normalizes a name for similarity scoring.

    Non-ASCII Latin-1 characters are removed, every other character that is not a letter, a
    number or `_` is replaced with a space, and the result is lowercased and trimmed.
    """
    stripped = rf"regexp_replace({text}, r'[\x80-\xFF]', '')"
    return rf"trim(lower(regexp_replace({stripped}, r'[^\p{{L}}\p{{N}}_]', ' ')))"


def clean_name(column: str) -> Column:
    """Normalize the given column with `clean_name_sql`."""
    return expr(clean_name_sql(quoted(column)))


def sorted_words_sql(cleaned_name: str) -> str:
    """Return SQL for the words of a cleaned name, sorted by code point and keeping duplicates."""
    return f"sort_array(array_remove(split({cleaned_name}, ' '), ''))"


@arrow_udf(StringType())
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    encoded = pc.dictionary_encode(texts)
    return pc.utf8_normalize(encoded.dictionary, "NFD").take(encoded.indices)


def strip_accents(column: str) -> Column:
    """Lowercase the given column and remove accents and strokes, returning null if the result is empty.

    Only non-ASCII values are sent to Python, and each distinct value is decomposed once per batch.
    """
    non_ascii = when(octet_length(column) > length(column), col(column))
    unaccented = coalesce(
        regexp_replace(_normalize_nfd(non_ascii), r"\p{Mn}", ""), column
    )
    return nullif(translate(lower(unaccented), "łøđ", "lod"), lit(""))
