"""Test PII detection against Python's regular expressions. All names and numbers are synthetic."""

import random
import re

from feederlake.llm.pii import detect_pii, redact_pii
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        doubled = (sum(divmod(digit * 2, 10)) for digit in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if holds(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_basic_pii_types_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_%a7é😀\n",
        "a@b.c",
        "x.y",
        "1.2",
        "0255",
        "256",
        "10.0.0.1",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "00000000000000", " version "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 30_000,
        "+1" + "(" * 50_000,
        "é 10.0.0.1 " * 5000,
    ]
    actual = detect_pii(
        make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    ).collect()
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    for row in actual:
        basic_spans = [span[:3] for span in row.spans if span.kind in PATTERNS]
        assert basic_spans == find_reference_spans(row.text or "")


CASES = {
    "pay GB82 WEST 1234 5698 7654 32 NOW": [
        ("iban", "GB82 WEST 1234 5698 7654 32", 0.7)
    ],
    "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
    "IBAN: DE88370400440532013000.": [],
    "CPF 111.444.777-35, not 111.444.777-36 or 111.111.111-11": [
        ("cpf", "111.444.777-35", 1.0)
    ],
    "my SSN is 219-09-9999": [("ssn", "219-09-9999", 0.5)],
    "part 219-09-9999": [],
    "call (555) 010-0199": [("local_phone", "(555) 010-0199", 0.5)],
    "lot 555-010-0199": [],
    "visa 4222222222222": [("short_card", "4222222222222", 0.5)],
    "host 10.0.0.1": [("ip", "10.0.0.1", 0.9)],
    "version 10.0.0.1": [("ip", "10.0.0.1", 0.4)],
    "a" * 200_000 + " @": [],
}


def test_validates_checksums_and_adjusts_scores_for_context_words(spark):
    for row in detect_pii(make_documents_df(spark, list(CASES))).collect():
        assert [
            (s.kind, row.text[s.start : s.end], s.score) for s in row.spans
        ] == CASES[row.text]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_data(spark):
    expected_by_text = {
        "😀 ann@example.org﻿é 10.0.0.1": "😀 <EMAIL>﻿é <IP>",
        "to root@10.0.0.1.example, +1 555 010 0199!": "to <EMAIL>, <PHONE>!",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    docs_df = make_documents_df(spark, list(expected_by_text))
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (t, "other") for t in expected_by_text.values()
    ]
