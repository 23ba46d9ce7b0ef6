"""Detect and redact PII with weak supervision, using only built-in DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Expectation-maximisation
estimates each labeler's reliability from their agreement (Dawid and Skene, 1979), and a logistic
classifier is trained on the resulting soft labels (Ratner et al., 2016). Training needs only a count of
each combination of votes and features, of which there are at most 61,440. Inference runs
row by row, without a shuffle.

Emails, IP addresses, card numbers and international phone numbers are labeled by their own validation rules.
These *base* spans serve as ground truth during training, and the classifier detects additional spans.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    flatten,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from marketfeed.functions.columns import once, build_struct
from marketfeed.llm.frames import sanitized_text
from marketfeed.llm.logistic import SparseRows, fit_logistic, logit, sigmoid
from marketfeed.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    DETECTORS,
    KINDS,
    LABELERS,
    Finder,
)

# Probability that a span is PII when all labelers abstain.
PRIOR = 0.25
# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20
RELIABILITY_RANGE = (0.55, 0.99)
# Strength of the L2 regularisation towards the labelers' weights, measured in spans.
RIDGE = 20.0

_ITERATIONS = 50
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities, and the classifier's weights for a span's votes and features."""

    reliabilities: dict[str, float]
    weights: list[float]
    bias_by_kind: dict[str, float]


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Fit the model on candidate spans from each full `text`. Return the prior model if there are none."""
    candidates = documents.select(
        explode(once(sanitized_text(), _proposals)).alias("span")
    )
    span = col("span")
    pattern_counts = sorted(
        candidates.groupBy(span.kind, _extract_features(span), span.verdict)
        .count()
        .collect(),
        key=str,
    )
    one_hot_kinds = np.eye(len(KINDS))[[KINDS.index(row[0]) for row in pattern_counts]]
    features = np.array([row[1] for row in pattern_counts], float).reshape(
        -1, len(LABELERS) + len(_SPAN_FEATURES)
    )
    labels, counts = (
        np.array([row[column] for row in pattern_counts], float) for column in (2, 3)
    )

    reliabilities, soft_labels = estimate_reliabilities(
        features[:, : len(LABELERS)], labels, counts
    )
    prior_weights = np.concatenate(
        [
            logit(reliabilities),
            np.zeros(len(_SPAN_FEATURES)),
            np.full(len(KINDS), logit(PRIOR)),
        ]
    )
    weights = fit_logistic(
        SparseRows.of(np.hstack([features, one_hot_kinds])),
        soft_labels,
        counts,
        prior_weights,
        RIDGE,
    ).tolist()
    labeler_names = [labeler.__name__ for labeler in LABELERS]
    biases = dict(zip(KINDS, weights[-len(KINDS) :]))
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist())), weights[: -len(KINDS)], biases
    )


def find_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` as `(kind, start, end, is_base)`, sorted by kind, then start.

    Offsets are in code points, and the end is exclusive. Base spans of different kinds may overlap;
    a classifier-detected span contained in another span is dropped. Null or empty text has no spans.
    Null and duplicate ids pass through.
    """

    def add_sort_key(span: Column) -> Column:
        output_span = build_struct(
            kind=span.kind, start=span.start, end=span.end, is_base=span.is_base
        )
        return build_struct(
            rank=array_position(lit(list(KINDS)), span.kind), found=output_span
        )

    spans = once(sanitized_text(), lambda text: _find_accepted_spans(text, model))
    return documents.select(
        "doc_id", sort_array(transform(spans, add_sort_key)).found.alias("spans")
    )


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans collapse into the first span's placeholder. Null text and text without spans are unchanged.
    """

    def mask_text(text: Column, spans: Column) -> Column:
        return when(
            size(spans) > 0,
            once(
                encode(text, "UTF-32"),
                lambda utf32_text: _mask_spans(utf32_text, spans),
            ),
        )

    redacted = once(
        sanitized_text(),
        lambda text: once(
            _find_accepted_spans(text, model), lambda spans: mask_text(text, spans)
        ),
    )
    return documents.withColumn("text", coalesce(redacted, "text"))


def estimate_reliabilities(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and the PII probability for each row of votes.

    Row i occurred `counts[i]` times. Its ground truth is `labels[i]`, where NaN means unlabeled.
    A single vote on an unlabeled span gives no evidence of the labeler's accuracy, so it is excluded.
    """
    counts = counts * (~np.isnan(labels) | (np.count_nonzero(votes, axis=1) > 1))
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_ITERATIONS):
        soft_labels = np.where(
            np.isnan(labels),
            sigmoid(logit(PRIOR) + votes @ logit(reliabilities)),
            labels,
        )
        correct_votes = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        estimates = (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
    return reliabilities, soft_labels


# Classifier features used in addition to the labeler votes.
_SPAN_FEATURES = (
    lambda span: length(span.value) >= 24,
    lambda span: span.before.rlike(r"""[=:] ?["']?\z"""),
    lambda span: span.before.rlike(r"(?:^|[.!?] |\n)\z"),
)


def _extract_features(span: Column) -> Column:
    return array(
        *(labeler(span) for labeler in LABELERS),
        *(feature(span).cast("int") for feature in _SPAN_FEATURES)
    )


def _proposals(text: Column) -> Column:
    """Return candidate spans from all detectors. Each hint runs once as a prefilter, so most texts skip most patterns."""
    hints = sorted({detector.hint for detector in DETECTORS})

    def run_detectors(hint_matches: Column) -> Column:
        span_arrays = (
            when(
                hint_matches[hints.index(detector.hint)], _find_matches(text, detector)
            )
            for detector in DETECTORS
        )
        return flatten(array_compact(array(*span_arrays)))

    return once(array(*map(text.rlike, hints)), run_detectors)


def _find_matches(text: Column, detector: Finder) -> Column:
    """Return the detector's spans, or null if there are none. Offsets are cumulative sums of match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = get(matches, index)
            null_boolean = lit(None).cast("boolean")
            is_valid = detector.check(value) if detector.check else null_boolean
            return build_struct(
                kind=lit(detector.kind),
                start=end - length(value),
                end=end,
                value=value,
                before=right(get(gaps, index), lit(CONTEXT_CHARACTERS)),
                after=left(get(gaps, index + 1), lit(CONTEXT_CHARACTERS)),
                passes=is_valid,
                verdict=is_valid if detector.decides else null_boolean,
            )

        segment_lengths = transform(
            matches, lambda value, index: length(get(gaps, index)) + length(value)
        )
        return transform(_prefix_scan(segment_lengths, operator.add), build_span)

    def locate_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            once(
                split(text, detector.pattern),
                lambda gaps: locate_matches(matches, gaps),
            ),
        )

    return once(regexp_extract_all(text, lit(detector.pattern), 0), locate_if_matched)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-negative array in log n passes, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        zero = lit(0)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), zero)
            ),
        )

    return once(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        ),
    )


def _find_accepted_spans(text: Column, model: SpanModel) -> Column:
    """Return the spans classified as PII, sorted by start. `covered` is the maximum end offset of the preceding spans."""
    biases = map_from_arrays(
        lit(list(model.bias_by_kind)), lit(list(model.bias_by_kind.values()))
    )

    def is_pii(span: Column) -> Column:
        terms = zip_with(
            _extract_features(span),
            lit(model.weights),
            lambda feature, weight: feature * weight,
        )
        return coalesce(
            span.verdict,
            aggregate(terms, biases[span.kind], lambda acc, term: acc + term) > 0,
        )

    def add_sort_key(span: Column) -> Column:
        sort_fields = {
            "start": span.start,
            "shortness": -span.end,
            "is_added": span.verdict.isNull(),
        }
        return build_struct(**sort_fields, kind=span.kind, end=span.end)

    def drop_contained_spans(spans: Column, max_ends: Column) -> Column:
        def add_coverage(span: Column, index: Column) -> Column:
            covered_end = coalesce(get(max_ends, index - 1), lit(0))
            return build_struct(
                kind=span.kind,
                start=span.start,
                end=span.end,
                is_base=~span.is_added,
                covered=covered_end,
            )

        return F.filter(
            transform(spans, add_coverage),
            lambda span: span.is_base | (span.end > span.covered),
        )

    sorted_spans = sort_array(
        transform(F.filter(_proposals(text), is_pii), add_sort_key)
    )
    return once(
        sorted_spans,
        lambda spans: once(
            _prefix_scan(spans.end, greatest),
            lambda max_ends: drop_contained_spans(spans, max_ends),
        ),
    )


def _mask_spans(utf32_text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. UTF-32 is fixed-width, so slicing doesn't scan the preceding text."""

    def slice_text(start: Column, end: Column) -> Column:
        segment = substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

    def build_masked_segment(span: Column) -> Column:
        masked_segment = concat(
            slice_text(span.covered, span.start), lit("["), upper(span.kind), lit("]")
        )
        return when(span.start >= span.covered, masked_segment)

    trailing_text = slice_text(
        array_max(spans.end), (length(utf32_text) / 4).cast("int")
    )
    return concat(array_join(transform(spans, build_masked_segment), ""), trailing_text)
