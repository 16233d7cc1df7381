"""Test PII detection against reference regexes, and PII masking. All addresses and numbers are synthetic."""

import hashlib
import re

from fieldobs.llm.pii import find_pii, mask_pii
from fieldobs.llm.queries import personal_data
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    executed_plan,
    random_texts,
)

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    return sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_DETECTORS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_personal_data_query_matches_reference_detectors(spark, tmp_path):
    parts = [
        CARD_NUMBER,
        "00000000000000",
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+1",
        "(555)",
        "010-0199",
        "255",
        "256",
        "0007",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(0, [*parts, "1.2.", "é", "𝔤", "x", "\n", "9" * 25], 1500),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted_rows(personal_data(spark, str(tmp_path)))
    for (_, *counts, digest, reported_spans), text in zip(actual, texts, strict=True):
        spans = reference_spans(text)
        assert counts == [
            sum(span[1] == rank for span in spans) for rank in range(4)
        ], text
        assert (
            digest
            == hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )
        assert {span[2] for span in spans} <= set(reported_spans.split(","))
    assert all(sum(row[column] for row in actual) > 10 for column in range(1, 5))


def test_detection_and_scores_depend_on_checksums_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.85)],
        "pay to GB82 WEST 1234 5698 7654 33 today": [],
        "call 555-010-0199": [("local_phone", 0.6)],
        "about 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "SSN 123-45-6789": [("ssn", 0.9)],
        "order 123-45-6789": [],
        "SSN 000-45-6789": [],
        "version 1.2.3.4": [("ip", 0.5)],
        f"{CARD_NUMBER} (Visa)": [("card", 1.0)],
    }
    actual = collect_by_doc_id(find_pii(documents(spark, expected)), "pii")
    assert [
        [(span["kind"], span["score"]) for span in spans] for spans in actual
    ] == list(expected.values())


def test_checksum_determines_span_boundaries(spark):
    expected = {
        "BE68 5390 0754 7034 BIC GKCCBEBB": "<IBAN> BIC GKCCBEBB",
        "é ES91 2100 0418 4502 0005 1332 EUR 50": "é <IBAN> EUR 50",
        "BE68539007547034 GB82WEST12345698765432 1": "<IBAN> <IBAN> 1",
        "NO12 BE68 5390 0754 7034 Then": "NO12 <IBAN> Then",
        "BE68 5390 0754 70342": "BE68 5390 0754 70342",
        f"card {CARD_NUMBER} 12/27": "card <GROUPED_CARD> 12/27",
        f"𝔤 5012 {CARD_NUMBER} 123": "𝔤 5012 <GROUPED_CARD> 123",
        "4111111111111111 378282246310005": "<GROUPED_CARD> <GROUPED_CARD>",
        "3782-822463-10005-12": "<GROUPED_CARD>-12",
        "4111 1111 1111 1112 12/27": "4111 1111 1111 1112 12/27",
        f"{CARD_NUMBER}2 13": f"{CARD_NUMBER}2 13",
        f"tracking {CARD_NUMBER} 12": f"tracking {CARD_NUMBER} 12",
    }
    assert collect_by_doc_id(mask_pii(documents(spark, expected)), "text") == list(
        expected.values()
    )


def test_grouped_cards_match_brute_force_search(spark):
    texts = random_texts(
        1,
        ["4111 ", "1111 ", "5105 ", "1051 ", "6011 ", "0004 ", "12 "],
        600,
        longest=12,
    )
    expected = []
    for text in texts:
        candidates = [
            (match.start(), match[1])
            for match in re.finditer(r"\b(?=([3-6]\d{3}( \d{4}){3}))", text)
        ]
        covered_ranges = [
            tuple(map(int, span[2].split(":")[1:])) for span in reference_spans(text)
        ]
        spans = [
            (start, start + 19)
            for start, candidate in candidates
            if passes_luhn(candidate)
        ]
        expected.append(
            [
                span
                for span in spans
                if not any(a <= span[0] and span[1] <= b for a, b in covered_ranges)
            ]
        )
    actual = collect_by_doc_id(find_pii(documents(spark, texts)), "pii")
    assert [
        [(s["start"], s["end"]) for s in spans if s["kind"] == "grouped_card"]
        for spans in actual
    ] == expected
    assert sum(map(len, expected)) > 30


def test_masking_preserves_non_pii_text_and_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"𝔤 é a@b.example﻿, {CARD_NUMBER}.",
        "+1.2.3.4 555 010 0199 end",
        "10.0.0.1",
    ]
    masked = mask_pii(
        documents(spark, texts).selectExpr(
            "*", "'own' AS _text", "1 AS _spans", "2 AS pii"
        )
    )
    assert collect_by_doc_id(masked, "text") == [
        *EDGE_CASE_TEXTS,
        "𝔤 é <EMAIL>﻿, <CARD>.",
        "<PHONE> end",
        "<IP>",
    ]
    assert masked.columns == ["doc_id", "text", "_text", "_spans", "pii"]


def test_masking_scales_linearly_with_long_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 30_000,
    ]
    assert collect_by_doc_id(mask_pii(documents(spark, texts)), "text") == [
        *texts[:3],
        "<EMAIL>",
        "é <EMAIL> " * 30_000,
    ]


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = find_pii(spark.range(0).selectExpr("string(id) AS text"))
    assert sorted_rows(result) == []
    assert not re.search("Python|Arrow|Exchange", executed_plan(result))
