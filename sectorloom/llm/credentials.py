"""Secret detection and redaction, including multi-part credentials.

Strong patterns are reported wherever they match. A username, host or short password is
inconclusive alone, so these weak candidates are reported only if an interval join finds a
complementary part nearby in the same scope. A scope is a paragraph or a ``[section]``; it never
spans documents, so the join needs no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sectorloom.llm import arrays, corpus

MAX_GAP = 200
PLACEHOLDER = "[REDACTED]"
FINDINGS_SCHEMA = (
    "array<struct<kind: string, role: string, start: int, end: int, linked: boolean>>"
)

SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|---|\[[^\[\]\n]+\][ \t\r]*\n)")


class Detector(NamedTuple):
    """A detection rule for one credential part. The regex must be valid in both Python and RE2.

    The value is the last matched group, or the full match if there is none. A match is discarded
    if its value is shorter than ``min_length`` or has fewer than ``min_entropy`` bits per character.
    With ``extends`` set, a match is reported only if it extends beyond other findings' values.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    weak: bool = False
    min_length: int = 1
    min_entropy: float = 0.0
    extends: bool = False


class Finding(NamedTuple):
    """The spans of a match and its value, as end-exclusive code point offsets."""

    start: int
    end: int
    value_start: int
    value_end: int
    detector: Detector
    linked: bool = False


def _assignment_pattern(key_names: str, value_pattern: str) -> str:
    return rf"""{_key_pattern(key_names)}["']?({value_pattern})"""


def _full_value_patterns(key_names: str) -> tuple[str, str]:
    """Build patterns for a single-line quoted value and for a whitespace-delimited value.

    They are separate so that neither consumes the other's matches. The second skips quoted values.
    """
    quoted = "|".join(
        rf"{quote}((?:\\.|{quote * 2}|[^{quote}\\\n])*){quote}" for quote in "\"'"
    )
    return (
        rf"{_key_pattern(key_names)}(?:{quoted})",
        rf"""{_key_pattern(key_names)}(?:(?:{quoted})()|["']?(\S+))""",
    )


def _key_pattern(key_names: str) -> str:
    return rf"""(?i)({key_names})["']?\x20*[:=]\x20*"""


SECRET_NAMES = "password|passwd|secret|token|api_?key"

BASE_DETECTORS = (
    Detector(
        "assign",
        "secret",
        _assignment_pattern(SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"),
        min_length=8,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", "[0-9a-f]{32,}"),
)

DETECTORS = (
    *BASE_DETECTORS,
    *(
        Detector("whole_value", "secret", pattern, min_length=8, extends=True)
        for pattern in _full_value_patterns(SECRET_NAMES)
    ),
    Detector(
        "private_key",
        "secret",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Detector(
        "service_token",
        "secret",
        r"\b(?:gh[pousr]_|glpat-|xox[abpr]-|sk_live_)[\w-]{20,}",
    ),
    Detector("url_password", "secret", r"://[\w.%+-]+:([^\s/@]+)@[\w.-]+"),
    *(
        Detector("password", "secret", pattern, weak=True, min_length=3)
        for pattern in _full_value_patterns(
            "password|passwd|passphrase|pwd|secret(?:_access)?_?key"
        )
    ),
    Detector(
        "random_key", "secret", "[A-Za-z0-9+/]{32,}={0,2}", weak=True, min_entropy=4.3
    ),
    Detector(
        "user",
        "identifier",
        _assignment_pattern(
            r"user(?:_?name|_?id)?|login|(?:client|account|key)_?id", r"[\w.@+-]+"
        ),
        weak=True,
    ),
    Detector(
        "host",
        "endpoint",
        _assignment_pattern("host(?:name)?|server|endpoint", r"[\w.:/-]+"),
        weak=True,
    ),
    Detector(
        "service_url",
        "endpoint",
        r"\b(?:postgres(?:ql)?|mysql|mongodb|rediss?|amqps?|s?ftp|ldaps?|smtps?|ssh)://[\w.:/-]+",
        weak=True,
    ),
)


def scan_text(
    text: str, detectors: Sequence[Detector], max_gap: int = MAX_GAP
) -> list[Finding]:
    """Return the findings in a text, sorted by start offset and then by detector order.

    A secret and an identifier or endpoint are linked to each other if they are in the same scope
    and at most ``max_gap`` characters apart. A weak or extending candidate is dropped as redundant
    if its value is contained in that of a stronger finding.
    """
    candidates = sorted(
        (
            finding
            for detector in detectors
            for finding in _find_candidates(text, detector)
        ),
        key=lambda finding: finding.start,
    )
    if not candidates:
        return []
    start, end, value_start, value_end = np.array(
        [finding[:4] for finding in candidates]
    ).T
    is_weak = np.array([finding.detector.weak for finding in candidates])
    is_secret = np.array([finding.detector.role == "secret" for finding in candidates])
    is_extension = np.array([finding.detector.extends for finding in candidates])
    is_eligible = np.ones(len(candidates), bool)
    for mask, stronger_mask in (
        (is_extension, ~is_extension & ~is_weak),
        (is_weak, ~is_weak),
    ):
        covered_end = _reach(
            value_start[stronger_mask], value_end[stronger_mask], value_start[mask]
        )
        is_eligible[mask] = covered_end < value_end[mask]

    # Offset the scopes by more than any gap or match length, so one join handles all of them.
    scope_breaks = [match.start() for match in SCOPE_BREAK.finditer(text)]
    scope_offset = np.searchsorted(scope_breaks, start) * (len(text) + max_gap + 1)
    start = start + scope_offset
    end = end + scope_offset
    is_linked = np.zeros(len(candidates), bool)
    for role_mask in (is_secret, ~is_secret):
        mask = is_eligible & role_mask
        other_mask = is_eligible & ~role_mask
        is_linked[mask] = (
            _reach(start[other_mask], end[other_mask], end[mask] + max_gap)
            >= start[mask] - max_gap
        )
    return [
        finding._replace(linked=has_link)
        for finding, has_link, is_strong in zip(
            candidates, is_linked.tolist(), is_eligible & ~is_weak
        )
        if has_link or is_strong
    ]


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, max_gap: int = MAX_GAP
) -> DataFrame:
    """Add a ``findings`` column with ``kind, role, start, end, linked`` from :func:`scan_text`.

    Spans cover full matches, leftmost and non-overlapping within a kind. Each row is scanned
    independently and in full, regardless of length; null and empty texts have no findings. An
    existing ``findings`` column is overwritten, and empty input gives empty output.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

    def scan_slice(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(texts))]
        for row_idx, _, findings in _scan_batch(texts, detectors, max_gap):
            rows[row_idx] = [
                (*f.detector[:2], f.start, f.end, f.linked) for f in findings
            ]
        return pa.array(rows, arrow_type)

    return docs.withColumn(
        "findings",
        arrays.map_slices(scan_slice, corpus.sanitize_text(), FINDINGS_SCHEMA),
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int = MAX_GAP,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the value of every finding in ``text``; overlapping values share one placeholder.

    A secret in an assignment ends at its closing quote, or otherwise at whitespace. Texts without
    findings (including nulls) and all other columns are left unchanged.
    """
    corpus.limit_arrow_batch_size(docs.sparkSession)

    def redact_slice(texts: pa.Array) -> pa.Array:
        redacted_texts = [None] * len(texts)
        for row_idx, text, findings in _scan_batch(texts, detectors, max_gap):
            segments, prev_end = [], -1
            for start, end in sorted((f.value_start, f.value_end) for f in findings):
                if start > prev_end:
                    segments.append(text[max(prev_end, 0) : start])
                prev_end = max(prev_end, end)
            redacted_texts[row_idx] = placeholder.join([*segments, text[prev_end:]])
        return pa.array(redacted_texts, pa.string())

    redacted = arrays.map_slices(redact_slice, corpus.sanitize_text(), "string")
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _scan_batch(
    texts: pa.Array, detectors: Sequence[Detector], max_gap: int
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the rows with findings, using Arrow's regex engine to prefilter detectors per text."""
    matches = np.zeros((len(texts), len(detectors)), bool)
    for i, detector in enumerate(detectors):
        matches[:, i] = pc.match_substring_regex(texts, detector.pattern)
    for row_idx in np.flatnonzero(matches.any(axis=1)):
        text = texts[row_idx].as_py()
        if findings := scan_text(
            text, [detectors[i] for i in np.flatnonzero(matches[row_idx])], max_gap
        ):
            yield row_idx, text, findings


def _find_candidates(text: str, detector: Detector) -> Iterator[Finding]:
    pattern = re.compile(detector.pattern, re.ASCII)
    for match in pattern.finditer(text):
        group = match.lastindex or 0
        value = match[group]
        if (
            len(value) >= detector.min_length
            and _entropy(value) >= detector.min_entropy
        ):
            yield Finding(*match.span(), *match.span(group), detector)


def _entropy(value: str) -> float:
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )


def _reach(starts: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the maximum end among the intervals that start at or before each limit."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(np.append(-np.inf, ends[order]))
    return max_ends[np.searchsorted(starts[order], limits, "right")]
