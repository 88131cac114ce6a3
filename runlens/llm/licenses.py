"""Detect licenses and rights statements in texts using prioritized signature rules.

Each text is normalized to lowercase words separated by single spaces. A single Aho-Corasick pass
finds which keywords occur, and only the rules with those keywords run their regular expression.
Overlapping detections are then resolved by priority and containment. No shuffle is required.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.frames import encode_utf8
from runlens.llm.license_rules import RULES, LicenseRule
from runlens.llm.tasks import map_rows

_SCHEMA = """
    doc_id long, n_words long, detections array<struct<label: string, kind: string,
    first_word: long, last_word: long, confidence: double, suppressed: boolean>>
"""
# Lowercases ASCII letters, keeps digits and non-ASCII bytes, and maps all other bytes to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Detection(NamedTuple):
    """A rule match, located by inclusive, zero-based word indices."""

    label: str
    kind: str
    first_word: int
    last_word: int
    confidence: float
    suppressed: bool


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Scan the ``text`` of every row for licenses and rights statements.

    Returns ``doc_id``, ``n_words``, all ``detections`` in text order, the distinct sorted
    ``labels`` of unsuppressed detections, and ``score`` (their maximum confidence, or 0).
    A detection is suppressed if it is contained in one of equal or higher priority, or overlaps one
    of higher priority. Ties on span and priority are broken in favor of the earlier rule.

    Null texts are treated as empty, and texts are never truncated. Every row gets a result,
    including duplicates and rows with a null id. Other columns are ignored, and an empty input
    returns no rows.
    """

    def scan_partition(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple]:
        scanner = LicenseScanner(rules)
        for doc_id, text in rows:
            words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
            yield doc_id, len(words), scanner.detect(words)

    scanned = map_rows(
        docs.select(F.col("doc_id").cast("long"), encode_utf8("text")),
        scan_partition,
        _SCHEMA,
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
            "score": F.coalesce(F.array_max(unsuppressed["confidence"]), F.lit(0.0)),
        }
    )


class LicenseScanner:
    """Per-task rule matcher. Each pattern is compiled lazily when its keyword is first found."""

    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = rules
        self._compiled: dict[int, re.Pattern] = {}
        indices_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            indices_by_keyword[rule.keyword].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in indices_by_keyword.items():
            self._keywords.add_word(keyword, tuple(rule_indices))
        self._keywords.make_automaton()

    def candidates(self, text: str) -> set[int]:
        """Return the indices of the rules whose keyword occurs in the normalized text."""
        keyword_hits = (
            {rule_indices for _, rule_indices in self._keywords.iter(text)}
            if self._rules
            else ()
        )
        return {
            rule_index for rule_indices in keyword_hits for rule_index in rule_indices
        }

    def detect(self, words: Sequence[bytes]) -> list[Detection]:
        """Return all detections in a tokenized text."""
        text = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = [
            (rule_index, *match.span())
            for rule_index in self.candidates(text)
            for match in self._pattern(rule_index).finditer(text)
        ]
        if not matches:
            return []
        space_offsets = list(
            accumulate((len(word) + 1 for word in text[1:].split(" ")), initial=0)
        )
        spans = [
            (
                rule_index,
                bisect_left(space_offsets, start),
                bisect_left(space_offsets, end) - 1,
            )
            for rule_index, start, end in matches
        ]
        return sorted(
            self._settle(spans),
            key=lambda detection: (detection.first_word, -detection.last_word),
        )

    def _settle(self, spans: list[tuple[int, int, int]]) -> Iterator[Detection]:
        """Resolve overlapping matches greedily, by highest priority and then longest span."""
        spans.sort(
            key=lambda span: (-self._rules[span[0]].priority, span[1] - span[2], span)
        )
        accepted_by_word: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for rule_index, first, last in spans:
            rule, word_indices = self._rules[rule_index], range(first, last + 1)
            suppressed = any(
                priority > rule.priority or (start <= first and last <= end)
                for word_index in word_indices
                for priority, start, end in accepted_by_word[word_index]
            )
            if not suppressed:
                for word_index in word_indices:
                    accepted_by_word[word_index].append((rule.priority, first, last))
            yield Detection(
                rule.label, rule.kind, first, last, rule.confidence, suppressed
            )

    def _pattern(self, rule_index: int) -> re.Pattern:
        if rule_index not in self._compiled:
            self._compiled[rule_index] = re.compile(
                f" (?:{self._rules[rule_index].pattern})(?= )"
            )
        return self._compiled[rule_index]
