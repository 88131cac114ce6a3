"""Test license detection on synthetic notices, and the prefilter against brute-force matching."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import Phase, find, settings
from hypothesis.strategies import from_regex

from runlens.llm import plans
from runlens.llm.license_rules import RULES, parse_rules
from runlens.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_prose

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Ich komme mit Lizenz und mit Freunden.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0, and photos CC BY 2.0": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "See https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either "
    "version 3 of the License": ["agpl-3.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "dual: GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2.0"],
    "Copyright (c) 2019 Nobody. All rights reserved.": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "They submit licenses, acc by hand, and took artistic license.": [],
}
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def test_assigns_most_specific_license_label(spark):
    actual = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert [row.labels for row in sorted(actual)] == list(NOTICES.values())
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in actual)


def test_prefilter_has_no_false_negatives():
    scanner = LicenseScanner(RULES)
    fast_settings = settings(database=None, phases=[Phase.generate])
    patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in RULES]
    assert len(RULES) > 300
    for rule_index, rule in enumerate(RULES):
        alphabet = "".join({*rule.pattern, *"a1 "})
        strategy = from_regex(rule.pattern, fullmatch=True, alphabet=alphabet)
        text = f" {find(strategy, bool, settings=fast_settings)} "
        matching_indices = {
            index for index, pattern in enumerate(patterns) if pattern.search(text)
        }
        assert (
            rule_index in matching_indices
            and matching_indices <= scanner.candidates(text)
        )


def test_resolves_overlaps_by_priority_then_containment_then_order():
    rules = [
        *parse_rules(
            "weak", 1, 0.5, "long `a b c`\ninner `b c`\ntwin `a b c`\nbeside `c d`"
        ),
        *parse_rules("weak", 1, 0.5, "beaten `x y`"),
        *parse_rules("strong", 2, 0.9, "winner `y z`"),
    ]
    hits = LicenseScanner(rules).detect(b"a b c d x y z".split())
    assert [tuple(hit[:1] + hit[2:4]) for hit in hits if not hit.suppressed] == [
        ("long", 0, 2),
        ("beside", 2, 3),
        ("winner", 5, 6),
    ]
    assert {hit.label for hit in hits if hit.suppressed} == {"inner", "twin", "beaten"}


@pytest.mark.parametrize("source", ["(`a` )?b", "`a`|b", "`ab`?", "`a.`"])
def test_rejects_keyword_not_required_by_pattern(source):
    with pytest.raises(ValueError, match="keyword"):
        parse_rules("name", 1, 1.0, f"label {source}")


def test_literal_phrase_results_match_reference_on_edge_cases(spark, tmp_path):
    boundary_cases = [
        "cc by cc_BY",
        "écc by",
        "cc\u00a0by",
        "é all\nrights--RESERVED",
        "cc bye",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *NOTICES,
        *boundary_cases,
        f"{generate_prose(1, 50_000)} {'CC-BY! ' * 2000}",
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, "cc by")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter()
    for doc_id, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        labels_by_pos = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        }
        pos_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
        expected[
            doc_id,
            len(words),
            len(labels_by_pos),
            *pos_bounds,
            ",".join(sorted({*labels_by_pos.values()})),
        ] += 1
    actual = plans.license_findings(spark, str(tmp_path)).collect()
    assert Counter(row[:6] for row in actual) == expected
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")} for row in actual
    )
    assert scan_licenses(documents(spark, [])).count() == 0
