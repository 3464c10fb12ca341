"""Quality filtering: remove low-quality lines first, then reject documents that lost too much text.

Every rule is a row-level SQL expression, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossweave.functions.sql import literal
from crossweave.llm.columns import (
    WORD_PATTERN,
    build_phrase_regex,
    let_binding_sql,
    with_columns_evaluated_once,
    has_word_sql,
    lines_sql,
    restore_columns,
    stash_columns,
    words_sql,
)

# Sentence terminators in Latin, CJK, Arabic and Indic scripts, and the closing quotes and brackets that may follow.
SENTENCE_ENDS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"'”’»)]"
SYMBOLS = "#*$%&|<>"
# Separators used in menus and breadcrumbs, and menu entries that appear on a line of their own.
MENU_SEPARATORS = ("|", "»", "›", ">", "·", "•", "/")
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
    "anmelden",
    "impressum",
    "kontakt",
    "startseite",
    "weiterlesen",
    "accueil",
    "connexion",
    "lire la suite",
    "contacto",
    "iniciar sesión",
    "inicio",
    "leer más",
)
# Phrases from legal footers, consent banners and placeholder text, in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "all rights reserved",
    "cookie policy",
    "copyright ©",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
    "we use cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "nutzungsbedingungen",
    "verwendet cookies",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "utilise des cookies",
    "aviso legal",
    "política de privacidad",
    "todos los derechos reservados",
    "utiliza cookies",
)
# Patterns for a copyright notice, a date or timestamp after a short label, and a URL.
COPYRIGHT_PATTERN = r"©|(?i:\(c\)|copyright) (?:19|20)\d\d"
TIMESTAMP_LINE_PATTERN = (
    r"^[^\d.!?:]{1,30}: *+(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})[\d\s:,.]*+$"
)
URL_PATTERN = r"(?:https?://|www\.)\S++"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality filters.

    A failed line is attributed to the first rule that applies:
    - `navigation`: it is one of `menu_entries`, or has at least two standalone separators and the
      separator-to-word ratio is at least `max_separator_share`.
    - `boilerplate`: it has at most `max_boilerplate_words` words and either contains one of `boilerplate_phrases`,
      matches the language-independent copyright or timestamp pattern, or has at least `min_shaped_chars`
      characters with the fraction of URLs, of digits or of uppercase letters above `max_shape_share`.
    - `punctuation`: it has more than `max_noise_per_word` symbols and runs of `!` or `?` per word, or
      lacks terminal punctuation. Truncated prose is exempt from the latter: a line that contains a
      sentence boundary and has at least `min_prose_words` words.

    A document fails if it has fewer than `min_words` words, if more than `max_repeat_percent` percent of them are
    in repeated `repeat_window`-grams, or if failed lines make up more than `max_loss` of its characters.
    """

    menu_entries: tuple[str, ...] = MENU_ENTRIES
    max_separator_share: float = 0.2
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    min_shaped_chars: int = 20
    max_shape_share: float = 0.6
    max_noise_per_word: float = 0.3
    min_prose_words: int = 10
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_loss: float = 0.4


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return every row of `docs` with failed lines removed from `text`, plus quality metrics and a `kept` flag.

    Metrics on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a
    word and duplicate an earlier line), `n_repeat_words` and `base_failed` (too short or too repetitive).
    Cleaning results: `n_navigation_lines`, `n_boilerplate_lines`, `n_punctuation_lines`, `lost_share`
    and `kept` (whether the document passes).

    Blank lines are preserved. Null or empty text is returned unchanged, with zero metrics and `kept` false.
    Rows are evaluated independently, so duplicate rows and null ids need no special handling. Runtime is
    O(n log n) in the text length. Empty input returns no rows. Input columns that share a name with an
    output column are overwritten.
    """
    df = stash_columns(docs, text=text)
    df = with_columns_evaluated_once(
        df, words=words_sql("text"), lines=lines_sql("coalesce(text, '')")
    )
    df = with_columns_evaluated_once(
        df,
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_repeat_words=_repeated_words_sql(rules.repeat_window),
        filled=f"filter(lines, line -> {has_word_sql('line')})",
        faults=f"transform(lines, line -> {_failed_line_rule_sql(rules)})",
    )
    df = with_columns_evaluated_once(
        df,
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        lost_share="length(concat_ws('', filter(lines, (line, i) -> faults[i] IS NOT NULL)))"
        " / greatest(length(concat_ws('', filled)), 1)",
    )
    failed_line_counts = {
        f"n_{rule}_lines": f"bigint(size(filter(faults, fault -> fault = '{rule}')))"
        for rule in ("navigation", "boilerplate", "punctuation")
    }
    return restore_columns(
        df,
        {
            text: "IF(text IS NULL, NULL, concat_ws('\\n', filter(lines, (line, i) -> faults[i] IS NULL)))",
            "n_words": "n_words",
            "word_chars": "word_chars",
            "n_symbols": f"bigint(regexp_count(coalesce(text, ''), {literal(_build_char_class(SYMBOLS))}))",
            "n_dup_lines": "bigint(size(filled) - size(array_distinct(filled)))",
            "n_repeat_words": "n_repeat_words",
            "base_failed": "base_failed",
            **failed_line_counts,
            "lost_share": "lost_share",
            "kept": f"NOT base_failed AND lost_share <= {rules.max_loss}D",
        },
    )


def _failed_line_rule_sql(rules: QualityRules) -> str:
    """Return SQL for the name of the first rule that `line` fails, or null if it passes."""
    sentence_end = _build_char_class(SENTENCE_ENDS)
    closing_punct = _build_char_class(CLOSING_PUNCTUATION)
    separator_count = f"regexp_count(line, {literal(rf' {build_phrase_regex(MENU_SEPARATORS)}(?= |$)')})"
    noise_count = (
        f"regexp_count(line, {literal(_build_char_class(SYMBOLS) + '|[!?]{2,}')})"
    )
    failed_rule = f"""CASE
        WHEN n = 0 THEN NULL
        WHEN line RLIKE {literal(rf'(?iu)^\s*{build_phrase_regex(rules.menu_entries)}\s*$')}
            OR {separator_count} >= greatest(2, {rules.max_separator_share}D * n) THEN 'navigation'
        WHEN n <= {rules.max_boilerplate_words} AND ({_is_boilerplate_sql(rules)}) THEN 'boilerplate'
        WHEN {noise_count} > {rules.max_noise_per_word}D * n THEN 'punctuation'
        WHEN n >= {rules.min_prose_words} AND line RLIKE {literal(rf'{sentence_end}{closing_punct}*+\s')} THEN NULL
        WHEN line NOT RLIKE {literal(rf'{sentence_end}{closing_punct}*+\s*+$')} THEN 'punctuation'
    END"""
    return let_binding_sql("n", f"regexp_count(line, r'{WORD_PATTERN}')", failed_rule)


def _is_boilerplate_sql(rules: QualityRules) -> str:
    def exceeds_max_share_sql(pattern: str) -> str:
        unmatched_length = f"length(regexp_replace(line, {literal(pattern)}, ''))"
        return f"length(line) - {unmatched_length} > {rules.max_shape_share}D * length(line)"

    patterns = (
        rf"(?iu)(?<!\w){build_phrase_regex(rules.boilerplate_phrases)}",
        COPYRIGHT_PATTERN,
        TIMESTAMP_LINE_PATTERN,
    )
    share_condition = " OR ".join(
        map(exceeds_max_share_sql, (URL_PATTERN, "[0-9]++", r"\p{Lu}++"))
    )
    pattern_conditions = [f"line RLIKE {literal(pattern)}" for pattern in patterns]
    return " OR ".join(
        [
            *pattern_conditions,
            f"length(line) >= {rules.min_shaped_chars} AND ({share_condition})",
        ]
    )


def _repeated_words_sql(ngram_size: int) -> str:
    """Return SQL that counts the `words` covered by an n-gram that occurs more than once.

    Most texts have no repeated n-gram, which a distinct count of hashes confirms cheaply. Otherwise
    the n-grams themselves are sorted so that duplicates are adjacent.
    """
    start_positions = f"sequence(1, size(words) - {ngram_size - 1})"
    ngram = f"slice(words, i, {ngram_size})"
    sorted_ngrams = f"sort_array(transform({start_positions}, i -> struct(concat_ws(' ', {ngram}) AS run, i AS start)))"
    repeated_ngrams = let_binding_sql(
        "runs",
        sorted_ngrams,
        "filter(runs, (r, i) -> r.run IN (get(runs, i - 1).run, get(runs, i + 1).run))",
    )
    newly_covered = f"transform(starts, (start, i) -> least({ngram_size}, start - get(starts, i - 1)))"
    total_covered = f"aggregate({newly_covered}, 0L, (a, b) -> a + b)"
    return f"""CASE
        WHEN size(words) <= {ngram_size} THEN 0L
        WHEN size(array_distinct(transform({start_positions}, i -> xxhash64({ngram})))) = size(words) - {ngram_size - 1} THEN 0L
        ELSE {let_binding_sql("starts", f"sort_array({repeated_ngrams}.start)", total_covered)}
    END"""


def _build_char_class(characters: str) -> str:
    return "[" + "".join(f"\\{character}" for character in characters) + "]"
