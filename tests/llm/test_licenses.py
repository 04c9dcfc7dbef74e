"""Test license detection on known notices and against a brute-force reference."""

import random
import re

import pytest

from lodgelex.llm.license_rules import RULES
from lodgelex.llm.licenses import scan_licenses
from tests.helpers import plan_of
from tests.llm.corpora import corpus, plain_words

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Copyright (c) 2020 Nobody. ALL RIGHTS\nRESERVED": "copyright,reserved",
    "Tous droits réservés.": "reserved",
    "This is not licensed under the MIT license": "denied",
    "Dual licensed: BSD 3-Clause or MPL 2.0": "bsd-3-clause,dual-license,mpl-2.0",
    "Kaffee mit Milch, acc by Apache helicopter; small rights reserved": "",
    "": "",
}


def detect_licenses_brute_force(text):
    """Apply every rule without the keyword prefilter and check suppression pairwise."""
    line = "".join(f"{word} " for word in plain_words(text))
    detections = [
        (
            line.count(" ", 0, match.start()),
            line.count(" ", 0, match.end()),
            rule_id,
            rule.priority,
        )
        for rule_id, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.regex}) ", line)
    ]

    def suppresses(a, b):
        if a[3] != b[3]:
            return a[3] > b[3] and a[0] < b[1] and b[0] < a[1]
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a < b)

    return sorted(
        (*d[:3], any(suppresses(other, d) for other in detections)) for d in detections
    )


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(0)
    fragments = [
        *NOTICES,
        *(re.sub(r"\(\?:|\[cs\]|[^\w ]", " ", rule.regex) for rule in RULES),
    ]
    texts = [*NOTICES, *(" ".join(rng.choices(fragments, k=6)) for _ in range(150))]
    rows = [*enumerate(texts), (-1, None), (None, "cc by"), (0, texts[0])]
    result = scan_licenses(
        corpus(spark, [*rows, (-2, "filler " * 100_000 + "CC-BY " * 5000)])
    )
    assert not re.search("Python|Arrow|Pandas", plan_of(result))
    result_rows = result.collect()
    assert len(result_rows) == len(rows)
    return dict(rows), {row.doc_id: row for row in result_rows}


def test_known_notices_get_their_most_specific_label(scanned):
    _, results = scanned
    assert {
        text: ",".join(results[i].labels) for i, text in enumerate(NOTICES)
    } == NOTICES
    assert (results[1].score, results[None].score, results[-1].score) == (0.95, 0.6, 0)


def test_keyword_prefilter_and_suppression_match_brute_force(scanned):
    texts, results = scanned
    for doc_id, text in texts.items():
        detections = [
            (d.start, d.stop, d.rule, d.suppressed) for d in results[doc_id].detections
        ]
        assert (results[doc_id].n_words, detections) == (
            len(plain_words(text)),
            detect_licenses_brute_force(text),
        )


def test_scans_long_text_without_truncation(scanned):
    assert [d.start for d in scanned[1][-2].detections] == list(
        range(100_000, 110_000, 2)
    )


def test_each_rule_keyword_appears_in_its_regex():
    assert len(set(RULES)) == len(RULES) > 250
    for rule in RULES:
        assert re.search(rf"(?<!\w){rule.keyword}(?!\w)", rule.regex)
