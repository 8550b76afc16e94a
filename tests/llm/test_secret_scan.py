"""Tests for secret scanning and redaction. All credentials, names and addresses are fake."""

import hashlib
import random
import re

from milepost.llm.queries import secret_findings
from milepost.llm.secret_scan import find_secrets, redact_secrets
from milepost.llm.tables import read_corpus_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

ACCESS = "AKIA" + "MADEUP00" * 2
KEY = "madeUpKey0/" * 3 + "example"
HEX = "0123456789abcdef" * 2
HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def find_high_confidence_spans(text: str | None, group: int = 1) -> list[tuple]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in HIGH_CONFIDENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(find_secrets(documents(spark, enumerate(texts)), **options).collect())
    return [
        [(kind, row.text[start:end]) for kind, start, end in row.secrets]
        for row in rows
    ]


def test_high_confidence_rules_match_reference_regexes(spark):
    rng = random.Random(11)
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "paſſwd",
        "=",
        " : ",
        "'",
        '"',
        "=",
        "😀é",
        " ",
        "\n\n",
    ]
    fragments += [ACCESS, ACCESS[:15], HEX, HEX[:31], "short", "long.enough"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)] + [
        "token=secret: abcdefghi"
    ]
    for row in find_secrets(documents(spark, enumerate(texts))).collect():
        high_confidence_spans = [
            tuple(span) for span in row.secrets if span.kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert high_confidence_spans == find_high_confidence_spans(row.text)


def test_low_confidence_matches_require_a_related_match_nearby(spark):
    expected = {
        f"see {KEY} there": [],
        "user=alice at https://example.com": [],
        f"{KEY} at https://example.com": [],
        "pwd: tiny1": [],
        f"{ACCESS} and {KEY}": [("access", ACCESS), ("key", KEY)],
        f"{ACCESS}\n \n{KEY}": [("access", ACCESS)],
        "[a]\nuser=alice\n[b]\npwd=tiny1\n": [],
        "db_user=alice\npwd=tiny1": [("login", "alice"), ("password", "tiny1")],
        "host=db.test; password=long-enough": [
            ("endpoint", "db.test"),
            ("assign", "long-enough"),
        ],
        "😀 pg://bob:p%w@db.test:5432/x": [
            ("login", "bob"),
            ("password", "p%w"),
            ("endpoint", "db.test:5432"),
        ],
    }
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_proximity_limit_is_exact_across_bin_boundaries(spark):
    orderings = [(ACCESS, KEY), (KEY, ACCESS)]
    cases = [
        (offset, gap, ordering)
        for offset in range(12)
        for gap in (10, 11)
        for ordering in orderings
    ]
    texts = [
        " " * offset + (" " * gap).join(ordering) for offset, gap, ordering in cases
    ]
    key_detected = [
        ("key", KEY) in findings
        for findings in collect_findings(spark, texts, reach=10)
    ]
    assert key_detected == [gap == 10 for _, gap, _ in cases]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = f"{generate_text(12, 30)} é token = '{HEX}'\n" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (3, HEX),
        (3, HEX),
        (3, "clean"),
        (None, f"😀{ACCESS}"),
        (4, long_text),
    ]
    docs = with_colliding_columns(documents(spark, rows), "secrets")
    scanned_rows = find_secrets(docs).collect()
    assert_colliding_columns_preserved(scanned_rows)
    assert len(scanned_rows) == len(rows)
    assert all(
        list(map(tuple, row.secrets)) == find_high_confidence_spans(row.text)
        for row in scanned_rows
    )
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns
    expected = [
        (doc_id, text and re.sub(f"{HEX}|{ACCESS}", "#", text)) for doc_id, text in rows
    ]
    assert sorted((row[:2] for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_redacted_text_has_no_findings(spark):
    text = f"user=alice password={HEX}.x pg://bob:pw@db.test {ACCESS} {KEY}"
    (row,) = find_secrets(redact_secrets(documents(spark, [(1, text)]))).collect()
    assert row.text == "user=# password=# pg://#:#@# # #".replace("#", "[REDACTED]")
    assert row.secrets == []


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    result = secret_findings(spark, medium_dir).collect()
    assert len(result) == len(texts) and any(row.spans for row in result)
    for row in result:
        spans = find_high_confidence_spans(texts[row.doc_id], group=0)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_PATTERNS
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    texts = [
        f"😀 token = '{HEX}'",
        f"{HEX}api_key=long-enough",
        "user=alice secret:long-enough",
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    high_confidence_spans = [
        "assign:2:43,hex:11:43",
        "hex:0:33,assign:32:51",
        "assign:11:29",
    ]
    result = sorted(secret_findings(spark, str(tmp_path)).collect())
    assert [row.spans for row in result] == [
        *high_confidence_spans[:2],
        f"login:5:10,{high_confidence_spans[2]}",
    ]
    digests = [
        hashlib.sha256(serialised_spans.encode()).hexdigest()
        for serialised_spans in high_confidence_spans
    ]
    assert [row.base_sha256 for row in result] == digests
