"""Normalization of obfuscated spellings, and Aho-Corasick lexicon matching on the normalized text."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crossweave.functions.workers import register_pickle_by_value
from crossweave.llm.kernels.batches import rebatch_by_bytes, run_offsets, split_words

register_pickle_by_value(__name__)

# Homoglyphs of each Latin letter, mostly Cyrillic and Greek.
HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏł",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟοø",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"
STEM_LENGTHS = (4, 5, 6)

_LOOKALIKES = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
} | LEET_DIGITS
# Matches a standalone number, @ or $ before a word character, or an exclamation mark inside a word.
_LEET_CONTEXT_PATTERN = re.compile(
    r"[0-9@$!](?:(?<=[0-9])(?<![\w@$].)[0-9]*+(?![\w@$])|(?<=[@$])[@$]?(?=\w)|(?<=\w!)(?=\w))"
)


class _NormalizationTable(dict):
    """A lazily populated translation table for `str.translate`."""

    def __missing__(self, code_point: int) -> str:
        base_chars = (
            c
            for c in unicodedata.normalize("NFKD", chr(code_point))
            if unicodedata.category(c) not in ("Mn", "Cf")
        )
        self[code_point] = "".join(
            _LOOKALIKES.get(c) or (c.casefold() if c.isalnum() else " ")
            for c in base_chars
        )
        return self[code_point]


_FOLDING = _NormalizationTable()
_SIGNS = str.maketrans(LEET_SYMBOLS | dict.fromkeys("0123456789", " "))


def normalize_text(text: str) -> str:
    """Normalize `text` to lowercase words separated by single spaces, with a leading and a trailing space.

    Accents and invisible characters are removed, and homoglyphs and leetspeak are mapped to the letters
    they represent. Standalone numbers and other non-alphanumeric characters act as word separators.
    """
    normalized = _LEET_CONTEXT_PATTERN.sub(
        lambda match: match[0].translate(_SIGNS), text
    ).translate(_FOLDING)
    return f" {' '.join(normalized.split())} "


class LexiconMatcher:
    """Matches `terms` (words, phrases or stems), skipping matches contained in one of the `exceptions`."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        ids_by_pattern: dict[str, list[int]] = {}
        for term_id, entry in [
            *enumerate(terms),
            *((-1, phrase) for phrase in exceptions),
        ]:
            if (pattern := normalize_text(entry)).strip():
                ids_by_pattern.setdefault(
                    pattern.rstrip() if entry.endswith(STEM_WILDCARD) else pattern, []
                ).append(term_id)
        self._automaton = ahocorasick.Automaton()
        for pattern, term_ids in ids_by_pattern.items():
            self._automaton.add_word(pattern, (len(pattern), term_ids))
        self._automaton.make_automaton()

    def occurrences(self, normalized_text: str) -> list[tuple[int, int, int]]:
        """Return a sorted list of (start, term ID, end) for all occurrences. Exceptions have term ID -1."""
        matches = self._automaton.iter(normalized_text) if len(self._automaton) else ()
        return sorted(
            (end + 1 - length, term_id, end + 1)
            for end, (length, term_ids) in matches
            for term_id in term_ids
        )

    def find(self, normalized_text: str) -> list[tuple[int, int, int]]:
        """Return (term ID, start, end) for each match not contained in an exception."""
        matches, exception_end = [], 0
        for start, term_id, end in self.occurrences(normalized_text):
            if term_id < 0:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                matches.append((term_id, start, end))
        return matches


def match_texts(
    texts: Iterator[pa.Array], weights: dict[str, float], exceptions: Sequence[str]
):
    """Yield each text's `n_words`, total match `weight`, `n_matches` and matched `terms` in order of appearance."""
    terms = sorted(weights)
    matcher = LexiconMatcher(terms, exceptions)
    numeric_fields = {
        "n_words": pa.int64(),
        "weight": pa.float64(),
        "n_matches": pa.int64(),
    }
    result_type = pa.struct({**numeric_fields, "terms": pa.list_(pa.string())})

    def match_text(text: str) -> tuple:
        text = normalize_text(text)
        term_counts = Counter(terms[term_id] for term_id, _, _ in matcher.find(text))
        weight = sum(weights[term] * count for term, count in term_counts.items())
        return (
            text.count(" ") - 1 - text.isspace(),
            weight,
            term_counts.total(),
            list(term_counts),
        )

    for batch in texts:
        yield pa.array([match_text(text.as_py()) for text in batch], result_type)


def locate_entries(
    texts: Iterator[pa.Array], weights: dict[str, float], exceptions: Sequence[str]
):
    """Yield the `term`, `weight`, `start` and `end` of each occurrence in each normalized text.

    Exceptions have a null term and weight.
    """
    entries = [*weights.items(), (None, None)]
    matcher = LexiconMatcher(list(weights), exceptions)
    result_type = pa.list_(
        pa.struct(
            {
                "term": pa.string(),
                "weight": pa.float64(),
                "start": pa.int64(),
                "end": pa.int64(),
            }
        )
    )
    for batch in texts:
        matches_per_text = (matcher.occurrences(text.as_py()) for text in batch)
        yield pa.array(
            [
                [(*entries[term_id], start, end) for start, term_id, end in matches]
                for matches in matches_per_text
            ],
            result_type,
        )


def fold_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        (normalize_text(text.as_py()) for text in texts), pa.string(), size=len(texts)
    )


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield `toxic` and `clean` document frequencies of words and stems, per batch of normalized, labelled texts."""
    for batch in rebatch_by_bytes(batches):
        words, word_ids, row_indices = split_words(batch["text"])
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for stem_length in (0, *STEM_LENGTHS):
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), STEM_WILDCARD, ""
            )
            encoded = pc.dictionary_encode(stems if stem_length else words)
            pair_keys = np.sort(
                encoded.indices.to_numpy()[word_ids].astype(np.int64) * batch.num_rows
                + row_indices
            )
            term_ids, doc_indices = np.divmod(
                pair_keys[run_offsets(pair_keys)[:-1]], batch.num_rows
            )
            total_counts = np.bincount(term_ids, minlength=len(encoded.dictionary))
            toxic_counts = np.bincount(
                term_ids[labels[doc_indices]], minlength=len(total_counts)
            )
            term_counts = pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": total_counts - toxic_counts,
                }
            )
            yield term_counts.filter(
                pc.greater(pc.utf8_length(encoded.dictionary), stem_length)
            )


def count_contexts(
    batches: Iterator[pa.RecordBatch], terms: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch `toxic` and `clean` document frequencies of the phrases around matches of `terms`.

    Each match contributes the matched words alone, with the preceding word, and with the following word.
    """
    matcher = LexiconMatcher(terms, ())
    for batch in rebatch_by_bytes(batches):
        counts_by_label = {True: Counter(), False: Counter()}
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            phrases = set()
            for _, start, end in matcher.find(text):
                end = text.find(" ", end - 1)
                context_start = max(text.rfind(" ", 0, start), 0)
                context_end = max(text.find(" ", end + 1), end)
                phrases.update(
                    (
                        text[start + 1 : end],
                        text[context_start + 1 : end],
                        text[start + 1 : context_end],
                    )
                )
            counts_by_label[label].update(phrases)
        if phrases := list(counts_by_label[True] | counts_by_label[False]):
            toxic_counts, clean_counts = (
                [counts_by_label[label][phrase] for phrase in phrases]
                for label in (True, False)
            )
            yield pa.record_batch(
                {"term": phrases, "toxic": toxic_counts, "clean": clean_counts}
            )
