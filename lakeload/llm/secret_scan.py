"""Scan documents for credentials, both in plaintext and inside nested encodings."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.encoded_layers import Span, decode_layers
from lakeload.llm.text import map_texts

FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, encodings: array<string>>>"
)

# Finding kind for a span whose encoded content exceeds the decoding budget. Treat it as a secret.
UNOPENED = "unopened"

# The decoding budget grows by this multiple of the document's length, so length alone never exhausts it.
FREE_EXPANSION = 16


class Rule(NamedTuple):
    """Detection rule that reports capture ``group`` of ``pattern`` as a ``kind`` secret if it meets ``min_length``.

    The span covers the group or, with ``whole_match``, the entire match, such as a password together with its key.
    """

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the spans of secrets among the leftmost non-overlapping matches."""
        for match in self.pattern.finditer(text):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


_ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Match values assigned to sensitive key names, cloud access key IDs, and long hexadecimal keys.
RULES = (
    Rule(
        "assign",
        re.compile(_ASSIGNMENT, re.ASCII | re.IGNORECASE),
        group=2,
        min_length=8,
    ),
    Rule("access", re.compile(r"AKIA[A-Z0-9]{12,}")),
    Rule("hex", re.compile(r"[0-9a-f]{32,}")),
)


def _drop_partial_findings(findings: list[tuple]) -> list[tuple]:
    """Drop partial matches from a single base64 line that are already covered by a match on the whole block."""
    max_end_by_key, fragments = {}, set()
    for kind, start, end, encodings in sorted(
        findings, key=lambda finding: (finding[1], -finding[2])
    ):
        group_key = kind, *encodings
        if "base64" in encodings and end <= max_end_by_key.get(group_key, 0):
            fragments.add((kind, start, end))
        else:
            max_end_by_key[group_key] = end
    return [finding for finding in findings if finding[:3] not in fragments]


def _find_secrets(
    text: str, rules: Sequence[Rule], max_decoded_bytes: int
) -> list[tuple]:
    kinds = [*(rule.kind for rule in rules), UNOPENED]
    matches: dict[tuple[int, int, int], list[str]] = {}
    for layer, is_decoded in decode_layers(
        text, max_decoded_bytes + FREE_EXPANSION * len(text)
    ):
        spans = [
            (index, span)
            for index, rule in enumerate(rules)
            for span in rule.spans(layer.text)
        ]
        for index, span in (
            spans if is_decoded else [*spans, (len(rules), (0, len(layer.text)))]
        ):
            start, end = layer.locate(*span)
            matches.setdefault((start, index, end), layer.encodings)
    findings = [
        (kinds[index], start, end, encodings)
        for (start, index, end), encodings in sorted(matches.items())
    ]
    return _drop_partial_findings(findings)


def scan_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, max_decoded_bytes: int = 64 << 20
) -> DataFrame:
    """Scan the full ``text`` of every row, including duplicates, and add ``secrets``, sorted by start and then rule.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points of the original text, and its
    ``encodings``, outermost first (empty for plaintext). The span covers everything that must be redacted: for base64,
    the character groups containing the secret, and for compressed data, the whole stream. Decoding has no depth limit.
    Content that exceeds a document's ``FREE_EXPANSION`` allowance by more than ``max_decoded_bytes`` is reported with
    kind ``unopened`` rather than silently skipped.

    Null and empty texts have no secrets. An existing ``secrets`` column is replaced. No shuffle is required.
    """

    def scan_batch(texts: list[bytes]) -> list[list[tuple]]:
        return [
            _find_secrets(data.decode(errors="replace"), rules, max_decoded_bytes)
            for data in texts
        ]

    return docs.withColumn(
        "secrets", map_texts(F.col("text"), scan_batch, FINDINGS_TYPE)
    )
