"""Detect personally identifiable information (PII) with weak supervision, using only DataFrame operations.

1. Extract candidate spans by pattern. Regex, gazetteer and context labelers vote on each one.
2. Scan the corpus once to count the candidates with each combination of votes and context features.
3. From those counts, use expectation-maximisation to estimate each labeler's reliability and the
   probability that each candidate is PII. Train a logistic span classifier on these soft labels.
4. Apply the classifier in a second scan.

Both scans process each row independently, so no text is shuffled. Only the counts are collected to
the driver, and their number is bounded by the possible label and feature combinations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from crossweave.functions.sql import literal
from crossweave.llm.columns import (
    let_binding_sql,
    with_columns_evaluated_once,
    sanitize_text_sql,
    restore_columns,
    stash_columns,
)
from crossweave.llm.pii_labelers import Detector, standard_detectors
from crossweave.llm.weak_labels import (
    estimate_reliabilities,
    fit_classifier,
    compute_posteriors,
)

# Characters of context available to the labelers on each side of a candidate.
CONTEXT_CHARS = 48
# Classifier features used in addition to the labeler votes.
CONTEXT_FEATURES = {
    "opens a sentence": r"before RLIKE r'(?:\A|\n|[.!?] )\z'",
    "follows a label": r"before RLIKE r'[:=] ?\W?\z'",
    "touches a word": r"before RLIKE r'\w\z' OR after RLIKE r'\A\w'",
    "closes a clause": r"after RLIKE r'\A(?:\z|[\n.,;!?)])'",
}
# Additive smoothing per vote combination, so the classifier can score combinations absent from the corpus.
PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic classifier weights for one detector, trained on `candidates` spans.

    `weights` holds the bias, then one weight per labeler, then one per entry in `CONTEXT_FEATURES`.
    """

    detector: Detector
    candidates: int
    reliabilities: Mapping[str, float]
    weights: tuple[float, ...]

    def score_sql(self, evidence: str) -> str:
        bias, *weights = self.weights
        terms = " + ".join(
            f"{weight!r}D * getbit({evidence}, {bit})"
            for bit, weight in enumerate(weights)
        )
        return f"1 / (1 + exp(-({bias!r}D + {terms})))"


def train_span_classifiers(
    docs: DataFrame, detectors: Sequence[Detector] | None = None, text: str = "text"
) -> list[SpanClassifier]:
    """Train one classifier per detector on all candidates in `docs`. Defaults to the standard detectors.

    No labeled data is required. Null text is treated as empty, and duplicate rows are counted separately.
    If there are no candidates, as with empty input, all labelers are assumed to be equally reliable.
    """
    detectors = detectors or standard_detectors()
    rows = _with_candidates(stash_columns(docs, text=text).select("text"), detectors)
    evidence_arrays = ", ".join(
        f"candidates{index}.evidence" for index in range(len(detectors))
    )
    observations = rows.selectExpr(
        f"posexplode(array({evidence_arrays})) AS (number, found)"
    ).selectExpr("number", "explode(found)")
    histograms = [
        np.zeros(1 << len(detector.labelers) + len(CONTEXT_FEATURES))
        for detector in detectors
    ]
    for index, evidence, count in (
        observations.groupBy(observations.columns).count().collect()
    ):
        histograms[index][evidence] = count
    return [*map(_train_classifier, detectors, histograms)]


def find_personal_data(
    docs: DataFrame,
    classifiers: Sequence[SpanClassifier],
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a `spans` column to `docs` with the PII spans that are marked `certain` or score above `threshold`.

    Each span has a `kind`, a `start` and exclusive `end` in code points, a `score` from 0 to 1 and a
    `certain` flag. Spans are sorted by kind (in classifier order), then by start and end. They may overlap,
    but an uncertain span is dropped if it is contained in the immediately preceding span by start offset.

    Text is searched in full, regardless of length. Null or empty text has no spans, and empty input returns
    no rows. Rows are processed independently, regardless of ids or duplicates. An existing `spans` column
    is overwritten.
    """
    detectors = [classifier.detector for classifier in classifiers]
    kinds = list(dict.fromkeys(detector.kind for detector in detectors))
    accepted_spans = (
        _accepted_spans_sql(
            classifier, index, kinds.index(classifier.detector.kind), threshold
        )
        for index, classifier in enumerate(classifiers)
    )
    rows = _with_candidates(stash_columns(docs, text=text), detectors)
    rows = with_columns_evaluated_once(
        rows, found=f"sort_array(concat({', '.join(accepted_spans)}))"
    )
    filtered_spans = "filter(found, (span, i) -> NOT span.doubtful OR i = 0 OR found[i - 1].end < span.end)"
    sorted_by_kind = f"sort_array(transform({filtered_spans}, span -> struct(span.rank, span.start, span.end, span AS span)))"
    fields = f"""array({", ".join(map(literal, kinds))})[span.rank] AS kind, span.start AS start,
        span.end AS end, span.score AS score, NOT span.doubtful AS certain"""
    return restore_columns(
        rows, {"spans": f"transform({sorted_by_kind}.span, span -> struct({fields}))"}
    )


def redact_personal_data(annotated_docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span from `find_personal_data` in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder, named after the earliest span (longest on ties). To skip
    some kinds, filter `spans` first. `spans` is not modified, so its offsets still refer to the original text.
    Text without spans, including null, is unchanged. Rows are processed independently, in time linear in their
    text length, and none are dropped.
    """

    def substring_sql(start: str, end: str) -> str:
        # UTF-32 is fixed-width, so a substring can be sliced by offset without scanning the text. The
        # decoder strips one leading byte-order mark, so prepend one to preserve any that is in the text.
        return f"decode(X'0000FEFF' || substr(wide, int(4 * {start} + 1), int(4 * ({end} - {start}))), 'UTF-32')"

    sortable_spans = "transform(spans, span -> struct(span.start AS start, -span.end AS minus_end, span.kind AS kind))"
    rows = stash_columns(annotated_docs, text=text, spans="spans")
    rows = with_columns_evaluated_once(
        rows, by_start=f"sort_array({sortable_spans})", ends="sort_array(spans.end)"
    )
    # A span overlaps no earlier span if and only if as many spans have ended before it as have started.
    previous_end = "coalesce(get(ends, i - 1), 0)"
    segment = f"IF({previous_end} <= span.start, {substring_sql(previous_end, 'span.start')} || '<' || upper(span.kind) || '>', '')"
    suffix = substring_sql("element_at(ends, -1)", "length(wide) DIV 4")
    concatenated = (
        f"concat_ws('', transform(by_start, (span, i) -> {segment}), {suffix})"
    )
    redacted = let_binding_sql(
        "wide", f"encode({sanitize_text_sql('text')}, 'UTF-32')", concatenated
    )
    return restore_columns(rows, {text: f"IF(size(spans) > 0, {redacted}, text)"})


def _train_classifier(detector: Detector, counts: np.ndarray) -> SpanClassifier:
    """Fit a classifier from `counts`, indexed by evidence bitmask: one bit per labeler, then one per context feature."""
    n_labelers = len(detector.labelers)
    features = (
        np.arange(len(counts))[:, None] >> np.arange(n_labelers + len(CONTEXT_FEATURES))
        & 1
    )
    votes = features[:, :n_labelers] * [labeler.vote for labeler in detector.labelers]
    reliabilities, prevalence = estimate_reliabilities(
        votes[counts > 0], counts[counts > 0]
    )
    # Candidates with no positive vote are labeled as non-PII.
    soft_labels = compute_posteriors(votes, reliabilities, prevalence) * (
        votes > 0
    ).any(axis=1)
    weights = fit_classifier(
        features, soft_labels, counts + PSEUDO_COUNT / 2 ** len(CONTEXT_FEATURES)
    )
    reliability_by_labeler = dict(
        zip((labeler.name for labeler in detector.labelers), reliabilities.tolist())
    )
    return SpanClassifier(
        detector, int(counts.sum()), reliability_by_labeler, tuple(weights.tolist())
    )


def _with_candidates(rows: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Add `matches`, `gaps` (the text around the matches) and `candidates` columns, suffixed by detector index."""
    rows = with_columns_evaluated_once(
        rows.withColumnRenamed("text", "raw"), text=sanitize_text_sql("raw")
    )
    rows = with_columns_evaluated_once(rows, has_digit="text RLIKE '[0-9]'")
    matches, gaps, candidates = {}, {}, {}
    for index, detector in enumerate(detectors):
        pattern = literal(detector.pattern)
        matches[f"matches{index}"] = (
            f"IF({detector.worth_trying}, regexp_extract_all(text, {pattern}, 0), array())"
        )
        gaps[f"gaps{index}"] = (
            f"IF(size(matches{index}) > 0, split(text, {pattern}), NULL)"
        )
        candidates[f"candidates{index}"] = _candidates_sql(detector, index)
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            with_columns_evaluated_once(rows, **matches), **gaps
        ),
        **candidates,
    )


def _candidates_sql(detector: Detector, index: int) -> str:
    """Build SQL for the plausible matches, each with its match index (`place`), `evidence` bitmask and `certain` flag."""
    matches, gaps = f"matches{index}", f"gaps{index}"
    conditions = [
        *(labeler.condition for labeler in detector.labelers),
        *CONTEXT_FEATURES.values(),
    ]
    evidence = " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    context_arrays = f"array(right({gaps}[i], {CONTEXT_CHARS})), array(left({gaps}[i + 1], {CONTEXT_CHARS}))"
    evidence_in_context = (
        f"zip_with({context_arrays}, (before, after) -> {evidence})[0]"
    )
    candidate = f"struct(i AS place, {evidence_in_context} AS evidence, {detector.certain} AS certain)"
    return f"array_compact(transform({matches}, (value, i) -> IF({detector.plausible}, {candidate}, NULL)))"


def _accepted_spans_sql(
    classifier: SpanClassifier, index: int, rank: int, threshold: float
) -> str:
    """Build SQL for one detector's accepted spans, as structs that sort by start, then longest first, then certain first.

    A match's end offset is the prefix sum of the gap and match lengths up to it. Precomputed block sums
    (square-root decomposition) keep this cheap for texts with very many matches.
    """

    def slice_sum_sql(values: str, offset: str, count: str) -> str:
        return f"aggregate(slice({values}, int({offset}) + 1, int({count})), 0L, (so_far, more) -> so_far + more)"

    matches = f"matches{index}"
    block_size = f"int(sqrt(size(matches{index})) + 1)"
    lengths = (
        f"transform({matches}, (value, i) -> length(gaps{index}[i]) + length(value))"
    )
    block_sums = f"transform(sequence(0, {block_size} - 1), b -> {slice_sum_sql('lengths', f'b * {block_size}', block_size)})"
    block_index = f"c.place DIV {block_size}"
    offset_in_block = f"c.place % {block_size}"
    end = f"{slice_sum_sql('totals', '0', block_index)} + {slice_sum_sql('lengths', f'c.place - {offset_in_block}', f'{offset_in_block} + 1')}"
    score = classifier.score_sql("c.evidence")
    span = f"""struct(stop - length({matches}[c.place]) AS start, -stop AS minus_end, NOT c.certain AS doubtful,
        stop AS end, {rank} AS rank, {score} AS score)"""
    accepted = f"filter(candidates{index}, c -> c.certain OR {score} > {threshold}D)"
    spans = f"transform({accepted}, c -> {let_binding_sql('stop', end, span)})"
    spans_with_bindings = let_binding_sql(
        "lengths", lengths, let_binding_sql("totals", block_sums, spans)
    )
    return f"IF(size(candidates{index}) > 0, {spans_with_bindings}, array())"
