"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from outreach.llm import jobs
from outreach.llm.pii import PrivacySettings, sanitise
from outreach.sources.storage import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *" .-_@+()é😀\n",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "25",
    "256",
    "0.0.007.",
    "4242",
    "+1 (555) 010",
]
FILLER_DOCS = [(100 + i, prose(i, 5) + " the of") for i in range(40)]


def taxonomy(term):
    return f"CASE {term} WHEN 'oncologist' THEN 'doctor' WHEN 'zyxtown' THEN 'zyxshire' END"


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn = sum(
            sum(divmod(digit * (1 + k % 2), 10)) for k, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in read_table_rows("documents"))]
    texts += ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "+3 782 822463 10005",
        "1" * 400 + ".1.1.1",
        "😀 a@b.co 1.2.3.4 " * 700,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_personal_data(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        spans = find_pii_spans(texts[row.doc_id])
        expected, kind_counts = [":".join(map(str, span)) for span in spans], Counter(
            s[0] for s in spans
        )
        assert [
            span for span in row.spans.split(",") if span[:4] not in ("", "term")
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            kind_counts[kind] for kind in PATTERNS
        ]


def test_disclosing_terms_are_generalised_when_safe_and_otherwise_redacted(spark):
    rows = [
        (1, "The Oncologist of Zyxtown: ann@example.com"),
        (2, "ANN@example.com, oncologist, Zyxtown, the 😀 end"),
        (3, "doctor the"),
        (4, "once of"),
        (5, "oncoming doctor"),
        (6, "lonely 10.0.0.1 words"),
        (6, "lonely 10.0.0.1 words"),
        (None, "Call +3 782 822463 10005 or Mary Major."),
        (7, None),
    ]
    settings = PrivacySettings(protected=["mary major"], generalise=taxonomy)
    result = sanitise(documents(spark, rows + FILLER_DOCS), settings)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        [
            (1, "The doctor of [REMOVED]: [EMAIL]"),
            (2, "[EMAIL], doctor, [REMOVED], the 😀 end"),
            *rows[2:5],
            *[(6, "[REMOVED] [IP] [REMOVED]")] * 2,
            (None, "Call [PHONE] or [NAME]."),
            (7, ""),
            *FILLER_DOCS,
        ]
    )


def test_disclosing_terms_are_redacted_for_entity_in_single_document(spark):
    filler_rows = [(100 + i, "the oncoming of") for i in range(200)]
    docs = documents(
        spark, [(1, "The oncologist of Zyxtown: ann@example.com"), *filler_rows]
    )
    actual = dict(sanitise(docs).select("doc_id", "text").collect())
    assert actual == dict(filler_rows) | {1: "The [REMOVED] of [REMOVED]: [EMAIL]"}


def test_term_is_replaced_by_most_specific_safe_term_that_always_cooccurs(spark):
    rows = [
        (1, "The oncologist, a hospital doctor: ann@example.com"),
        (2, "ann@example.com is the hospital doctor and oncologist today"),
    ]
    filler_texts = (
        ["the doctor"] * 9
        + ["the hospital"] * 20
        + ["today"] * 5
        + ["the a is and"] * 200
    )
    docs = documents(spark, [*rows, *enumerate(filler_texts, start=10)])
    actual = dict(sanitise(docs).select("doc_id", "text").collect())
    assert actual[1] == "The doctor, a hospital doctor: [EMAIL]"
    assert actual[2] == "[EMAIL] is the hospital doctor and doctor today"


@pytest.mark.parametrize("list_length", [0, 1, 16])
def test_texts_with_rare_and_common_entities_match_brute_force(
    spark, monkeypatch, list_length
):
    monkeypatch.setattr("outreach.llm.pii._LIST_LENGTH", list_length)
    rng = random.Random(2)
    token_lists = [
        [f"w{int(900 ** rng.random())}" for _ in range(rng.randrange(1, 12))]
        + [
            f"mail{int(200 ** rng.random())}@example.com"
            for _ in range(rng.randrange(4))
        ]
        for _ in range(300)
    ]
    token_lists += token_lists[:20] + [["solo", "copied@example.com"]] * 30
    settings = PrivacySettings()

    def discloses(term, entity):
        prior = sum(entity in tokens for tokens in token_lists) / len(token_lists)
        cooccurs = [entity in tokens for tokens in token_lists if term in tokens]
        posterior = (sum(cooccurs) + settings.smoothing * prior) / (
            len(cooccurs) + settings.smoothing
        )
        return math.log(posterior / prior) / -math.log(prior) >= settings.max_disclosure

    texts = [" ".join(tokens) for tokens in token_lists]
    flagged = {
        row.doc_id: [
            texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == "term"
        ]
        for row in sanitise(documents(spark, enumerate(texts)), settings).collect()
    }
    expected = [
        [
            t
            for t in tokens
            if "@" not in t and any(discloses(t, e) for e in tokens if "@" in e)
        ]
        for tokens in token_lists
    ]
    assert flagged == dict(enumerate(expected)) and expected[-1] == ["solo"]


@pytest.mark.parametrize("smoothing", [0, 0.5])
@pytest.mark.parametrize("min_texts", [1, 2, 8])
def test_flagged_terms_match_brute_force_pointwise_mutual_information(
    spark, min_texts, smoothing
):
    rng = random.Random(1)
    token_lists = []
    for _ in range(300):
        person = rng.randrange(12)
        words = [f"w{rng.randrange(60)}" for _ in range(4)] + [f"p{person}"] * (
            rng.random() < 0.6
        )
        token_lists.append(
            words + [f"mail{person}@example.com"] * (rng.random() < person / 14)
        )
    token_lists += token_lists[:30]

    def find_docs(*terms):
        return [tuple(tokens) for tokens in token_lists if set(terms) <= set(tokens)]

    def discloses(term, entity):
        joint_docs = find_docs(term, entity)
        term_docs = find_docs(term)
        entity_docs = find_docs(entity)
        prior = len(entity_docs) / len(token_lists)
        pmi = math.log(
            (len(joint_docs) + smoothing * prior) / (len(term_docs) + smoothing) / prior
        )
        has_min_support = len(set(joint_docs)) >= min_texts
        return has_min_support and pmi >= 0.7 * math.log(
            len(token_lists) / len(entity_docs)
        )

    texts = [" ".join(tokens) for tokens in token_lists]
    settings = PrivacySettings(
        max_disclosure=0.7, min_texts=min_texts, smoothing=smoothing
    )
    rows = sanitise(documents(spark, enumerate(texts)), settings).collect()
    flagged = {
        row.doc_id: [
            texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == "term"
        ]
        for row in rows
    }
    expected = [
        [t for t in tokens[:-1] if "@" in tokens[-1] and discloses(t, tokens[-1])]
        for tokens in token_lists
    ]
    assert flagged == dict(enumerate(expected)) and 20 < sum(map(bool, expected)) < 120


def test_contact_lists_do_not_cross_join_addresses_and_names(spark, monkeypatch):
    row_counts = []

    def spy_materialize(df, name):
        materialized_df = materialize(df, name)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("outreach.llm.pii.materialize", spy_materialize)
    entries = [f"p{i} of box{i}@example.com" for i in range(300)]
    filler_rows = [(1000 + i, "of example com") for i in range(900)]
    contact_lists = [(-1, "\n".join(entries)), (-2, "\n".join(reversed(entries)))]
    docs = documents(spark, [*enumerate(entries), *contact_lists, *filler_rows])
    actual = dict(sanitise(docs).select("doc_id", "text").collect())
    redacted_entry = "[REMOVED] of [EMAIL]"
    redacted_lists = dict.fromkeys([-1, -2], "\n".join([redacted_entry] * 300))
    assert (
        actual
        == dict(filler_rows)
        | dict.fromkeys(range(300), redacted_entry)
        | redacted_lists
    )
    assert max(row_counts) < 20 * len(entries)


def test_handles_long_repetitive_texts_and_empty_input(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "+1" + "(" * 100_000,
    ]
    rows = [*enumerate(long_texts), (9, "a@b" + ".c" * 50_000), (10, "é x@y.z" * 5000)]
    actual = dict(sanitise(documents(spark, rows)).select("doc_id", "text").collect())
    assert actual == {
        **dict(enumerate(long_texts)),
        9: "[EMAIL]",
        10: "é [EMAIL]" * 5000,
    }
    assert sanitise(documents(spark, [])).count() == 0
