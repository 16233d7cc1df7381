"""Test detection of license notices and full texts in prose, and check Dice scores against the definition."""

import re
from itertools import pairwise
from random import Random

import pytest

from fieldobs.llm.license_templates import DEFAULT_TEMPLATES, Template, read_templates
from fieldobs.llm.licenses import scan_licenses
from fieldobs.llm.queries import document_licenses, read_table
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
)


def split_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def dice(a, b):
    a, b = set(pairwise(a)), set(pairwise(b))
    return 2 * len(a & b) / (len(a) + len(b))


def full_license_text(name):
    return max(
        (template.text for template in DEFAULT_TEMPLATES if template.license == name),
        key=len,
    )


def detected_license_names(docs, **options):
    return [
        [match["license"] for match in matches]
        for matches in collect_by_doc_id(scan_licenses(docs, **options), "licenses")
    ]


def test_identifies_each_template_embedded_in_prose(spark):
    rng = Random(0)
    texts = [
        " ".join(
            [
                *random_words(rng, 30),
                "\n * ".join(template.text.upper().split()),
                *random_words(rng, 30),
            ]
        )
        for template in DEFAULT_TEMPLATES
    ]
    assert detected_license_names(documents(spark, texts)) == [
        [template.license] for template in DEFAULT_TEMPLATES
    ]


def test_pruning_keeps_spans_that_meet_threshold(spark, tmp_path):
    rng = Random(1)
    template_words = {
        f"size{size}": [f"w{size}x{i}" for i in range(size)] for size in (4, 9, 20, 45)
    }
    for name, words in template_words.items():
        (tmp_path / f"{name}.txt").write_text(" ".join(words))
    texts, expected = [], []
    for name, original in list(template_words.items()) * 25:
        words = list(original)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(original))
            words[pos : pos + rng.randint(0, 2)] = [
                f"z{rng.getrandbits(40)}"
            ] * rng.randint(0, 1)
        words = ["before", *words, "after"]
        best_score = max(
            dice(words[start:end], original)
            for end in range(len(words) + 1)
            for start in range(end)
        )
        texts.append(" ".join(words))
        expected.append(
            [(name, pytest.approx(best_score))] if best_score >= 0.8 else []
        )
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts), read_templates(tmp_path), threshold=0.8),
        "licenses",
    )
    assert [
        [(match["license"], match["dice"]) for match in matches] for matches in actual
    ] == expected


def test_category_uses_most_restrictive_license_and_ignores_mentions(spark):
    expected = {
        "All rights reserved.": "reserved",
        "All rights reserved. Released under the MIT Licence.": "permissive",
        "Code under the MIT License; pictures licensed under CC BY-NC 4.0.": "non-commercial",
        "Licensed under CC BY-NC.": "non-commercial",
        "Licensed under the GPL.": "copyleft",
        "She studied at MIT and lost her driving license under the bridge.": None,
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, expected)), "license_category"
    ) == list(expected.values())


def test_detects_creative_commons_notice_variants(spark):
    prefix = "This work is licensed under a Creative Commons"
    expected = {
        f"{prefix} Attribution 4.0 International License.": "CC-BY-4.0",
        f"{prefix} Attribution-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        f"{prefix} Attribution-NonCommercial-ShareAlike 4.0 International License.": "CC-BY-NC-SA-4.0",
        f"{prefix} Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND-3.0",
        f"{prefix} Attribution-Share Alike 2.5 Licence.": "CC-BY-SA-2.5",
        "Photo of a heron. Licence: CC BY-NC 4.0, cropped.": "CC-BY-NC-4.0",
        "To view a copy, visit https://creativecommons.org/licenses/by-nd/4.0/legalcode": "CC-BY-ND-4.0",
        "conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License": "CC-BY-SA-4.0",
    }
    assert detected_license_names(documents(spark, expected)) == [
        [name] for name in expected.values()
    ]


def test_detects_full_texts_with_missing_heading_and_words(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    texts = []
    for name in names:
        words = full_license_text(name).split()
        # Synthetic corruption: drop the first 40 words and every 100th remaining word.
        texts.append(" ".join(word for i, word in enumerate(words[40:]) if i % 100))
    assert detected_license_names(documents(spark, texts)) == [[name] for name in names]


def test_detects_matches_that_meet_threshold_despite_long_insertions(spark):
    texts, expected = [], []
    for name in ("MIT", "Apache-2.0", "CC0-1.0", "MPL-2.0", "GPL-3.0"):
        original = split_words(full_license_text(name).replace("https", "http"))
        for count in (12, 20, 60, 100):
            words = list(original)
            # Insert synthetic navigation menu text in the middle of the license.
            words[len(words) // 2 : len(words) // 2] = [
                f"menu{i}" for i in range(count)
            ]
            texts.append(" ".join(["home", *words, "contact"]))
            expected.append(
                [(name, pytest.approx(dice(words, original)))]
                if dice(words, original) >= 0.9
                else []
            )
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts)), "licenses")
    assert [
        [(match["license"], match["dice"]) for match in matches] for matches in actual
    ] == expected
    assert expected.count([]) == 3


def test_spdx_expression_reports_all_licenses_and_selects_least_restrictive_alternative(
    spark,
):
    expected = {
        "MIT AND GPL-3.0-only": ("copyleft", "MIT GPL-3.0"),
        "GPL-2.0+ OR mit */": ("permissive", "(GPL-2.0) MIT"),
        "MIT OR Apache-2.0 AND CC-BY-NC-4.0": (
            "permissive",
            "MIT (Apache-2.0) (CC-BY-NC-4.0)",
        ),
        "(MIT OR Apache-2.0) AND CC-BY-NC-4.0": (
            "non-commercial",
            "MIT (Apache-2.0) CC-BY-NC-4.0",
        ),
        "((GPL-2.0-or-later WITH Linux-syscall-note) and Zlib": (
            "copyleft",
            "GPL-2.0 Zlib",
        ),
        "EUPL-1.2)) OR LicenseRef-Own AND": ("other", "(EUPL-1.2) LicenseRef-Own"),
        "0BSD\nAND GPL-3.0": ("permissive", "0BSD"),
        "(" * 5000 + "ISC": ("permissive", "ISC"),
        "\n": (None, ""),
    }
    scanned_df = scan_licenses(
        documents(
            spark, [f"é x // SPDX-License-Identifier: {text}" for text in expected]
        )
    )
    actual = collect_by_doc_id(scanned_df, "licenses")
    formatted = [
        " ".join(m["license"] if m["binding"] else f"({m['license']})" for m in matches)
        for matches in actual
    ]
    assert list(
        zip(collect_by_doc_id(scanned_df, "license_category"), formatted)
    ) == list(expected.values())
    assert [(match["first_word"], match["last_word"]) for match in actual[0]] == [
        (2, 5),
        (7, 10),
    ]


def test_ties_resolve_to_first_template(spark):
    templates = [
        Template("b", "other", "one two three"),
        Template("a", "other", "two three four"),
    ]
    docs = documents(spark, ["one two three four"] * 2)
    assert detected_license_names(docs, templates=templates) == [["b"]] * 2
    assert detected_license_names(docs, templates=templates[::-1]) == [["a"]] * 2


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "of the " * 200_000 + ". All rights reserved",
        "All rights reserved. " * 3000,
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS licenses")
    assert list(map(len, detected_license_names(docs))) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 3000]
    assert detected_license_names(docs.limit(0)) == []


def test_document_licenses_flags_only_documents_with_a_notice(spark, sample_data):
    docs = read_table(spark, str(sample_data), "documents")
    expected_df = docs.filter(r"text RLIKE '(?i)licensed?\\W|rights\\W+reserved'")
    flagged_df = document_licenses(spark, str(sample_data)).filter("licenses <> ''")
    assert sorted_rows(flagged_df, "doc_id") == sorted_rows(expected_df, "doc_id") != []
