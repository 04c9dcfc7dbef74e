"""Tests for PII detection by format (against reference regexes) and by learned context.

All addresses, numbers and identifiers here are synthetic test data.
"""

import random
import re
from collections import Counter

from lodgelex.llm.pii import DISCOVERED_KIND, detect_pii
from lodgelex.llm.text_sql import replace_spans
from tests.llm.corpora import corpus


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def detect_pii_brute_force(text):
    return [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_rule_based_detection_matches_reference_regexes(spark):
    fragments = [
        *" .-+@_(\n😀é1x",
        "ann@example.com",
        "a.b",
        "192.0.2.1",
        "256",
        "0000000000007",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        " and ",
    ]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(14)))) for i in range(1500)
    ]
    rows += [(-1, None), (None, "ann@example.com"), *[(-2, "a@b.c+d@e.f")] * 2]
    prefix = "x" * 200_000 + " " + "1-" * 100_000 + " @ " + "7" * 100_000 + " or "
    long_text = prefix + "ann@example.com, " * 3000
    expected = {doc_id: detect_pii_brute_force(text) for doc_id, text in rows}
    expected[-3] = [
        ("email", start, start + 15) for start in range(len(prefix), len(long_text), 17)
    ]

    findings = detect_pii(corpus(spark, [*rows, (-3, long_text)])).findings.collect()
    assert Counter(row.doc_id for row in findings) == Counter(
        [-3, *(doc_id for doc_id, _ in rows)]
    )
    for row in findings:
        assert [span for span in row.spans if span.kind != DISCOVERED_KIND] == expected[
            row.doc_id
        ]


def test_bootstrapping_discovers_context_patterns_and_identifiers(spark):
    texts = [
        *(f"Please ring +1 202 555 01{i:02}" for i in range(30)),
        *(f"Please ring (202) 555-02{i:02}" for i in range(8)),
        *(f"Pager: (202) 555-02{i:02}" for i in range(8)),
        "😀 my pager is broken. New pager: ZX-99812, or ann@example.com",
        *(
            f"See the {value}"
            for value in ("a@example.com", "b@example.com", "c@example.com")
        ),
        *[
            "See the model XJ-20000, see the sea, the sky, the rest; see the end, see the map"
        ]
        * 3,
        *["Mirror 192.0.2.1"] * 20,
        "Mirror AB-123456",
    ]
    docs = corpus(spark, [*enumerate(texts), (-1, None)])
    result = detect_pii(docs)
    confidence = {row.pattern: row.confidence for row in result.patterns.collect()}
    assert set(confidence) == {"ring _", "please ring _", "pager _"}
    assert confidence["pager _"] < confidence["ring _"]

    redacted_df = result.redact(docs)
    assert redacted_df.columns == docs.columns
    assert {row.text for row in redacted_df.collect()} == {
        "Please ring <phone>",
        "Please ring <identifier>",
        "Pager: <identifier>",
        "😀 my pager is broken. New pager: <identifier>, or <email>",
        "See the <email>",
        texts[50],
        "Mirror <ip>",
        "Mirror AB-123456",
        None,
    }


def test_replace_spans_uses_code_point_offsets_and_handles_overlaps(spark):
    rng, rows = random.Random(0), []
    for _ in range(300):
        text = "".join(rng.choices("a é😀\ufeff\ufffe\x00", k=rng.randint(1, 20)))
        offsets = [
            sorted(rng.sample(range(len(text) + 1), 2))
            for _ in range(rng.randint(1, 6))
        ]
        spans = [
            (start, stop, f"<{n}>") for n, (start, stop) in enumerate(sorted(offsets))
        ]
        expected, cursor = "", 0
        for start, stop, replacement in spans:
            expected += text[cursor:start] + replacement if start >= cursor else ""
            cursor = max(cursor, stop)
        rows.append((text, spans, expected + text[cursor:]))
    schema = "text string, spans array<struct<start int, stop int, mark string>>, expected string"
    replaced_df = spark.createDataFrame(rows, schema).selectExpr(
        replace_spans("text", "spans")
    )
    assert [row[0] for row in replaced_df.collect()] == [
        expected for *_, expected in rows
    ]


def test_large_email_dump_is_fully_redacted(spark):
    dump = "".join(f"é user{i}@mail.example.com\n" for i in range(50_000))
    docs = corpus(spark, [(1, dump), (2, "")])
    redacted = dict(detect_pii(docs).redact(docs).select("doc_id", "text").collect())
    assert (
        Counter(redacted[1].split("\n")) == {"é <email>": 50_000, "": 1}
        and redacted[2] == ""
    )
