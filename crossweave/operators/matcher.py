"""A supervised model that predicts whether two records are the same entity, from name, country, fuel and capacity.

Pairs have the columns `name`, `country`, `fuel` and `capacity`, and their `other_<column>` counterparts.
The model learns which frequent words are generic ("power station") and which distinguish
similar records ("west", "ii"), and then fits a weight for each comparison level.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_extract_all, trim

from crossweave.files import FileSystemPath
from crossweave.functions.sql import other
from crossweave.functions.text import strip_accents
from crossweave.operators.estimation import fit_level_weights
from crossweave.operators.joins import lookup_join
from crossweave.operators.scoring import score_pairs
from crossweave.operators.vocabulary import Vocabulary
from crossweave.scratch import measure
from crossweave.sources.stored import replace_table

FIELDS = ["name", "country", "fuel", "capacity"]

FREQUENT_WORD_SHARE = 0.002
MIN_FREQUENT_WORD_COUNT = 3
# A word is informative if pairs that differ in it have a match rate below this.
INFORMATIVE_MATCH_RATE = 0.3
MIN_ABBREVIATION_LENGTH = 4

_SIDE_PREFIXES = ("", other(""))
# Lower bounds of the comparison levels for the name score and for the log ratio of the capacities.
_NAME_THRESHOLDS = (50, 65, 80, 86, 90, 91, 100)
_CAPACITY_THRESHOLDS = (0.0001, 0.05, 0.12, 0.2, 0.4, 0.8)
_LEVEL_COUNTS = {
    "name_level": len(_NAME_THRESHOLDS) + 3,  # missing, abbreviation, then by score
    "words_level": 2,  # whether an informative word appears on one side only
    "country_level": 4,  # unknown, different, fuzzy match, exact match
    "fuel_level": 3,
    "capacity_level": len(_CAPACITY_THRESHOLDS) + 2,  # unknown, then by ratio
}


@dataclass(frozen=True)
class Matcher:
    """A trained model. `vocabulary` holds every frequent word, with a two-bit `mark` for the sides it is informative on."""

    vocabulary: Vocabulary
    weights: dict[str, list[float]]

    @classmethod
    def train(cls, labelled_pairs: DataFrame) -> Matcher:
        """Train on pairs with a non-null `is_match` label."""
        pairs = measure(
            _normalize_fields(
                labelled_pairs.select(*FIELDS, *map(other, FIELDS), "is_match"),
                _SIDE_PREFIXES,
            )
        )
        frequent_words = Vocabulary(_find_frequent_words(pairs.rows, pairs.count))
        vocabulary = Vocabulary(
            _classify_frequent_words(
                frequent_words.rows,
                _with_name_features(pairs.rows, frequent_words, _SIDE_PREFIXES),
            )
        )
        levels_df = _with_comparison_levels(
            _with_name_features(pairs.rows, vocabulary, _SIDE_PREFIXES)
        )
        return cls(vocabulary, fit_level_weights(levels_df, _LEVEL_COUNTS, "is_match"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Matcher:
        words_df = spark.read.schema("word string, mark int").parquet(f"{path}/words")
        return cls(
            Vocabulary(words_df, stored=True),
            json.loads(FileSystemPath(spark, f"{path}/weights.json").read_text()),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to the directory `path`."""
        replace_table(self.vocabulary.rows, f"{path}/words")
        FileSystemPath(spark, f"{path}/weights.json").write_text(
            json.dumps(self.weights, indent=1)
        )

    def with_core(self, records: DataFrame) -> DataFrame:
        """Add `core`: the name without accents, and without numbers and frequent words if any other words remain."""
        return _with_name_features(
            _normalize_fields(records, [""]), self.vocabulary, [""]
        ).select(*records.columns, "core")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `match_probability`, which is never null."""
        logit_terms = (
            f"array({', '.join(f'{w}D' for w in weights)})[{name}]"
            for name, weights in self.weights.items()
        )
        levels_df = _with_comparison_levels(
            _with_name_features(
                _normalize_fields(pairs, _SIDE_PREFIXES),
                self.vocabulary,
                _SIDE_PREFIXES,
            )
        )
        return levels_df.selectExpr(
            *pairs.columns,
            f"1 / (1 + exp(-({' + '.join(logit_terms)}))) AS match_probability",
        )


def find_abbreviations(cores: DataFrame) -> DataFrame:
    """Return the pairs of `core` values where the matcher treats `short` as an abbreviation of `long`."""
    distinct_cores = (
        cores.select("core")
        .where(f"length(core) >= {MIN_ABBREVIATION_LENGTH}")
        .distinct()
    )
    prefix_pairs = (
        distinct_cores.selectExpr(
            "core AS long", f"{_strip_vowels_sql('core')} AS skeleton"
        )
        .where(f"length(skeleton) >= {MIN_ABBREVIATION_LENGTH}")
        .selectExpr(
            "*",
            f"explode(sequence({MIN_ABBREVIATION_LENGTH}, length(skeleton))) AS size",
        )
        .selectExpr(
            "xxhash64(long) AS long_hash",
            "xxhash64(left(skeleton, size)) AS short_hash",
        )
    )
    for side in ("short", "long"):
        cores_by_hash = distinct_cores.selectExpr(
            f"xxhash64(core) AS {side}_hash", f"core AS {side}"
        )
        prefix_pairs = lookup_join(
            prefix_pairs, cores_by_hash, [f"{side}_hash"], "inner"
        )
    return prefix_pairs.select("short", "long")


def _strip_vowels_sql(column: str) -> str:
    return f"regexp_replace({column}, '(?<!^)[aeiouy ]', '')"


def _normalize_fields(df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Add each side's name tokens (`words`), country name (`land`) and country `code`, lowercased and without accents.

    The input country may be a name, a code, or a name followed by its code in parentheses.
    """
    word_pattern = lit(r"[\p{L}\p{N}]+")
    code_pattern = r"r'(?:^|\()([a-z]{2,3})\)?$'"
    normalized_cols, country_cols = {}, {}
    for prefix in prefixes:
        normalized_cols[f"{prefix}words"] = regexp_extract_all(
            strip_accents(f"{prefix}name"), word_pattern, 0
        )
        normalized_cols[f"{prefix}land"] = trim(strip_accents(f"{prefix}country"))
        country_cols[f"{prefix}code"] = expr(
            f"nullif(regexp_extract({prefix}land, {code_pattern}), '')"
        )
        country_cols[f"{prefix}land"] = expr(
            f"nullif(trim(regexp_replace({prefix}land, {code_pattern}, '')), '')"
        )
    return df.withColumns(normalized_cols).withColumns(country_cols)


def _find_frequent_words(pairs: DataFrame, pair_count: int) -> DataFrame:
    """Return words that co-occur with many distinct words, so one name repeated across pairs makes no word frequent."""
    longest_other_word = "array_max(transform(array_remove(words, word), w -> struct(length(w) AS size, w AS text))).text"
    return (
        pairs.selectExpr("explode(array(words, other_words)) AS words")
        .distinct()
        .selectExpr("words", "explode(array_distinct(words)) AS word")
        .groupBy("word")
        .agg(expr(f"count(DISTINCT {longest_other_word}) AS company"))
        .where(
            f"company >= {max(MIN_FREQUENT_WORD_COUNT, FREQUENT_WORD_SHARE * pair_count)}"
        )
        .selectExpr("word", "0 AS mark")
    )


def _with_name_features(
    df: DataFrame, vocabulary: Vocabulary, prefixes: Sequence[str]
) -> DataFrame:
    """Add each side's `core` name and the words that are informative on that side (`telling`)."""
    for bit, prefix in enumerate(prefixes):
        words_col = f"{prefix}words"
        rare_words_sql = f"filter({words_col}, (word, i) -> get(marks, i) IS NULL AND btrim(word, '0123456789') != '')"
        df = vocabulary.with_marks(df, words_col).selectExpr(
            "* EXCEPT (marks)",
            f"get(array_remove(array(concat_ws(' ', {rare_words_sql}), concat_ws(' ', {words_col})), ''), 0) AS {prefix}core",
            f"filter({words_col}, (word, i) -> getbit(get(marks, i), {bit}) = 1) AS {prefix}telling",
        )
    return df


def _classify_frequent_words(frequent_words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Flag informative words per side, with the overall match rate as a prior: "2" may be a unit on one side and a plant on the other."""
    one_sided_words = (
        "array(array_except(words, other_words), array_except(other_words, words))"
    )
    overall_rate = "(count_if(is_match) + 0.5) / (count(*) + 1)"
    side_rates = (
        f"(count_if(is_match AND side = {n}) + {overall_rate}) / (count_if(side = {n}) + 1)"
        for n in (0, 1)
    )
    bitmask_sql = " + ".join(
        f"IF({rate} < {INFORMATIVE_MATCH_RATE}, {1 << side}, 0)"
        for side, rate in enumerate(side_rates)
    )
    word_flags = (
        pairs.where("core = other_core")
        .selectExpr("is_match", f"posexplode({one_sided_words}) AS (side, extra)")
        .selectExpr("*", "explode(extra) AS word")
        .groupBy("word")
        .agg(expr(f"{bitmask_sql} AS bits"))
    )
    return frequent_words.join(word_flags, "word", "left").selectExpr(
        "word", "coalesce(bits, 0) AS mark"
    )


def _with_comparison_levels(pairs: DataFrame) -> DataFrame:
    def bucketize_sql(value: str, thresholds: Sequence[float]) -> str:
        return " + ".join(f"int({value} >= {threshold})" for threshold in thresholds)

    def is_abbreviation_sql(short: str, long: str) -> str:
        return f"length({short}) >= {MIN_ABBREVIATION_LENGTH} AND startswith({_strip_vowels_sql(long)}, {short})"

    unmatched_informative_words = (
        "array_except(telling, other_words) || array_except(other_telling, words)"
    )
    is_similar_country = """contains(land, other_land) OR contains(other_land, land)
        OR 5 * levenshtein(land, other_land) <= greatest(length(land), length(other_land)) + 1"""
    return score_pairs(pairs, "core", "other_core", cleaned=True).selectExpr(
        "*",
        f"""CASE WHEN core IS NULL OR other_core IS NULL THEN 0
                 WHEN score < 90 AND ({is_abbreviation_sql("core", "other_core")} OR {is_abbreviation_sql("other_core", "core")}) THEN 1
                 ELSE 2 + {bucketize_sql("score", _NAME_THRESHOLDS)} END AS name_level""",
        f"IF(size({unmatched_informative_words}) > 0, 1, 0) AS words_level",
        f"""CASE WHEN land = other_land OR code = other_code THEN 3 WHEN {is_similar_country} THEN 2
                 WHEN land != other_land OR length(code) = length(other_code) THEN 1 ELSE 0 END AS country_level""",
        "coalesce(1 + int(lower(trim(fuel)) = lower(trim(other_fuel))), 0) AS fuel_level",
        "abs(ln(capacity) - ln(other_capacity)) AS log_ratio",
        f"coalesce(1 + {bucketize_sql('log_ratio', _CAPACITY_THRESHOLDS)}, 0) AS capacity_level",
    )
