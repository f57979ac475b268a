"""Test license detection with handwritten cases and against brute-force template matching."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from gridtally.llm.license_templates import TEMPLATES
from gridtally.llm.licenses import scan_licenses
from gridtally.llm.queries import document_licenses
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    load_sample_texts,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
LICENSE_BY_NOTICE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def test_each_template_matches_its_own_license(spark):
    results = collect_by_id(
        scan_licenses(documents(spark, [text for _, text in TEMPLATES]))
    )
    assert [results[doc_id][1:3] for doc_id in sorted(results)] == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


def test_detects_license_notice_variants(spark):
    license_texts = dict(TEMPLATES)
    # The copyright holders are fictional.
    edited_bsd = license_texts["BSD-3-Clause"].replace("the copyright holder", "Acme")
    cases = {
        f"{generate_prose(24, 1)} Gadget is distributed under the MIT licence. {generate_prose(24, 2)}": [
            "MIT"
        ],
        "LICENCED UNDER GPLv2\n(c) 2020 Acme Works. All rights reserved.": [
            "GPL-2.0",
            ALL_RIGHTS_RESERVED,
        ],
        f"Copyright 1999 A Person\n\n{edited_bsd}": ["BSD-3-Clause"],
        "# "
        + license_texts["Apache-2.0"].replace("\n", "\n# ")
        + f"\n\n{generate_prose(900, 3)}": ["Apache-2.0"],
        "Licensed under the Imaginary License. MIT has a license. No rights reserved.": [],
    }
    texts = [*cases, *EDGE_CASE_TEXTS]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [results[doc_id].licenses for doc_id in sorted(results)] == [
        cases.get(text, []) for text in texts
    ]
    assert {row[1:3] for row in results.values() if not row.licenses} == {(None, None)}


def test_detects_licenses_across_paragraphs_and_within_sentences(spark):
    license_texts = dict(TEMPLATES)
    bsd2, bsd3 = (
        re.sub(r"\n(?=\d\.)", "\n\n", license_texts[f"BSD-{n}-Clause"]) for n in (2, 3)
    )
    notice = "This project is licensed under the {} - see the LICENSE file for details."
    verbatim_cases = {
        bsd3: ["BSD-3-Clause"],
        f"{bsd2}\n\nAsk for specific prior written permission.": ["BSD-2-Clause"],
        f"{bsd2}\n\n{bsd3}\n\n{license_texts['MIT']}": [
            "BSD-2-Clause",
            "BSD-3-Clause",
            "MIT",
        ],
        notice.format("MIT License"): ["MIT"],
        notice.format("CC BY-NC 4.0") * 2000: ["CC-BY-NC-4.0"],
    }
    # The inserted clause is synthetic.
    cases = verbatim_cases | {
        bsd3.replace("\n\n2.", f"\n\n{generate_prose(60, 5)}\n\n2."): ["BSD-3-Clause"],
        notice.format("Mozilla Public License, version 1.1"): [],
    }
    texts = [
        f"{generate_prose(300, 1)}\n\n{case}\n\n{generate_prose(1800, 2)}"
        for case in cases
    ]
    results = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [results[doc_id].licenses for doc_id in sorted(results)] == list(
        cases.values()
    )
    assert {results[doc_id].dice for doc_id in range(len(verbatim_cases))} == {1.0}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    def bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    def find_best_window(words: list[str]) -> list[tuple]:
        min_dice = Fraction(str(threshold))
        candidates = []
        for start, last in combinations(range(len(words)), 2):
            window = bigrams(words[start : last + 1])
            for name, template_words in templates.items():
                template_bigrams = bigrams(template_words)
                overlap = len(window & template_bigrams)
                total_size = (
                    len(window)
                    + (len(window) < len(template_bigrams))
                    + len(template_bigrams)
                )
                dice = 2 * overlap / total_size
                if dice >= threshold and last - start <= (len(template_words) - 1) * (
                    2 / min_dice - 1
                ):
                    candidates.append(
                        (min_dice * total_size - 2 * overlap, -dice, name, -overlap)
                    )
        return [
            (neg_overlap, neg_dice, name)
            for _, neg_dice, name, neg_overlap in sorted(candidates)[:1]
        ]

    rng = random.Random(3)
    vocabulary = ["k" * length for length in range(1, 150)]
    templates = {
        f"T{size:02}": rng.choices(vocabulary, k=size) for size in range(2, 30, 3)
    }
    templates["T99"] = templates["T05"]
    passages, expected = [], []
    for doc_id in range(300):
        words = rng.choice(list(templates.values()))
        words = words[rng.randint(0, len(words) // 2) :] + rng.choices(
            "xyz", k=doc_id % 9
        )
        passage_bigrams = bigrams(words)
        scores = {
            name: 2
            * len(passage_bigrams & bigrams(template_words))
            / (len(passage_bigrams) + len(bigrams(template_words)))
            for name, template_words in templates.items()
        }
        best_name = max(scores, key=scores.get)
        passages.append(" ".join(words))
        matches = find_best_window(words)
        if scores[best_name] >= threshold:
            matches.append(
                (
                    -len(passage_bigrams & bigrams(templates[best_name])),
                    -scores[best_name],
                    best_name,
                )
            )
        match = (min(matches)[2], -min(matches)[1]) if matches else (None, None)
        expected.append((doc_id, *match))
    custom_templates = [(name, " ".join(words)) for name, words in templates.items()]
    licenses_df = scan_licenses(documents(spark, passages), custom_templates, threshold)
    assert collect_sorted_rows(licenses_df, "doc_id", "license", "dice") == expected


def test_handles_duplicate_rows_empty_input_and_no_usable_templates(spark):
    docs_df = documents(spark, ["All rights reserved."] * 3, [1, 1, None])
    actual = collect_sorted_rows(scan_licenses(docs_df), "doc_id", "license")
    assert actual == [(doc_id, ALL_RIGHTS_RESERVED) for doc_id in (None, 1, 1)]
    assert (
        collect_sorted_rows(scan_licenses(docs_df, [("Short", "reserved")]), "license")
        == [(None,)] * 3
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scans_sample_without_python_udfs_or_shuffle(spark, medium_dir):
    licenses_df = document_licenses(spark, medium_dir)
    expected = {
        doc_id: sorted(
            {name for notice, name in LICENSE_BY_NOTICE.items() if notice in text}
        )
        for doc_id, text in load_sample_texts(medium_dir).items()
    }
    assert {
        doc_id: row.licenses for doc_id, row in collect_by_id(licenses_df).items()
    } == expected
    assert "Exchange" not in get_physical_plan(
        licenses_df
    ) and "Python" not in get_physical_plan(licenses_df)
