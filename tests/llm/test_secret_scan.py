"""Test secret scanning against Python's regular expressions. All credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, lit

from feederlake.llm.secret_scan import scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples

# Secret type -> (regex, capture group holding the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def make_fake_secret(seed):
    return hashlib.sha1(seed.encode()).hexdigest()


def test_basic_secret_types_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"=: '\"é😀\nx",
        "token",
        "PassWd",
        "API_KEY",
        "apikey",
        "secret=",
        "ſecret",
        "AKIA",
        "ABCD1234",
        "0123abcdef01",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)]
    rows = [
        *enumerate([*texts, f"é token={make_fake_secret('often')} " * 3000]),
        *EDGE_CASE_ROWS,
    ]
    actual = scan_secrets(
        make_documents_df(spark, rows), col("doc_id"), col("label")
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, [span[:3] for span in row.spans]) for row in actual
    ) == to_sorted_tuples(
        (doc_id, find_reference_spans(text or "")) for doc_id, text in rows
    )


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    rows = [
        (n, make_fake_secret("docs"), f"repo{n}", f"owner{n % 5}") for n in range(10)
    ]
    rows += [
        (n, make_fake_secret("own"), f"repo{n % 3}", "owner1") for n in range(10, 20)
    ]
    rows += [
        (20, make_fake_secret("two"), "a", "owner1"),
        (21, make_fake_secret("two"), "a", None),
        (21, make_fake_secret("two"), "a", None),
    ]
    rows += [
        (22, "password = changeme_before_use", None, None),
        (23, f"token: {make_fake_secret('docs')}", "repo0", "owner0"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, repository string, owner string"
    )
    actual = scan_secrets(docs_df, col("repository"), col("owner")).collect()
    verdicts = {row.doc_id: [span[3:] for span in row.spans] for row in actual}
    assert len(actual) == len(rows)
    assert verdicts[0] == [(10, 5, "example")] and verdicts[23] == verdicts[0] * 2
    assert verdicts[10] == [(3, 1, "live")]
    assert verdicts[21] == [(2, 2, "shared")]
    assert verdicts[22] == [(1, 1, "weak")]


def test_detects_known_formats_without_context_keywords(spark):
    body = make_fake_secret("format").upper()
    texts = {
        "vendor": f"ghp_{body}",
        "jwt": f"eyJ{body}.{body}.{body}",
        "url": f"postgres://user:{body}@db.invalid",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n",
    }
    docs_df = make_documents_df(spark, list(texts.values()))
    result_df = scan_secrets(docs_df, lit("a"), lit("b")).sort("doc_id")
    assert [[span.kind for span in row.spans] for row in result_df.collect()] == [
        [kind] for kind in texts
    ]
