"""Tests for license detection, with Dice coefficients checked against a pure Python reference."""

import random

from salesmart.llm.license_templates import FULL_TEXTS, TEMPLATES
from salesmart.llm.licenses import scan_licenses
from tests.llm.corpora import documents, make_edge_case_texts, generate_text
from tests.support import collect_rows


def scan(spark, texts, *columns, **options):
    result = scan_licenses(documents(spark, enumerate(texts)), **options)
    return collect_rows(result.orderBy("doc_id").select(*columns))


def test_detects_every_template_in_embedded_comment(spark):
    comments = (
        "\n".join(f" * {line}" for line in text.splitlines()) for _, text in TEMPLATES
    )
    texts = [
        f"{generate_text(1, 200)}.\n{comment}\n\n{generate_text(2, 200)}"
        for comment in comments
    ]
    assert scan(spark, texts, "license", "dice") == [
        (name, 1.0) for name, _ in TEMPLATES
    ]


def test_detects_variants_and_ignores_incidental_mentions(spark):
    expected = {
        "RELEASED UNDER THE MIT LICENCE": ["MIT"],
        "Some words. (c) 2020 Nobody. All rights reserved. More words.": [
            "All-Rights-Reserved"
        ],
        "This file is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "All rights reserved.\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "All-Rights-Reserved",
        ],
        "She studied at MIT and has a driving license.": [],
        "Licensed under the Imaginary License.": [],
        "Not all rights reserved for members were used that year.": [],
    }
    assert scan(spark, expected, "licenses") == [
        (names,) for names in expected.values()
    ]


def test_detects_bsd_3_clause_with_reworded_third_clause(spark):
    template = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    texts = [template.replace("copyright holder", "University")]
    assert scan(spark, texts, "licenses") == [(["BSD-3-Clause"],)]


def test_detects_long_license_from_body_text(spark):
    collapsed = [" ".join(text.split()) for text in FULL_TEXTS.values()]
    without_header = f"{generate_text(1, 3000)}\n\n{FULL_TEXTS['LGPL-3.0'][300:]}\n{generate_text(2, 3000)}"
    actual = scan(spark, [*collapsed, without_header], "licenses", "dice")
    # An exhibit in MPL 1.1 contains the sentence "All Rights Reserved."
    expected = {name: [name] for name in FULL_TEXTS} | {
        "MPL-1.1": ["MPL-1.1", "All-Rights-Reserved"]
    }
    assert [names for names, _ in actual] == [*expected.values(), ["LGPL-3.0"]]
    assert all(dice > 0.95 for _, dice in actual)


def test_notice_is_not_suppressed_by_overlapping_full_text(spark):
    texts = ["Mozilla Public License Version 1.1\nAll rights reserved."]
    assert scan(spark, texts, "licenses") == [(["MPL-1.1", "All-Rights-Reserved"],)]


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    template_words = [rng.choices("abcdefgh", k=rng.randint(2, 40)) for _ in range(25)]
    templates = [
        (f"T{i:02}", " ".join(words)) for i, words in enumerate(template_words)
    ]
    texts = [
        " ".join(
            words[: rng.randint(1, 40)]
            + rng.choices("abcdefghxyz", k=rng.randint(0, 12))
        )
        for words in template_words * 8
    ]

    def find_best_match(text):
        bigrams = [
            set(zip(t.split(), t.split()[1:]))
            for t in (text, *dict(templates).values())
        ]
        scored = [
            (
                -2 * len(bigrams[0] & candidate) / (len(bigrams[0]) + len(candidate)),
                -len(candidate),
                name,
            )
            for (name, _), candidate in zip(templates, bigrams[1:])
        ]
        neg_dice, _, name = min(scored)
        return (name, -neg_dice) if -neg_dice >= 0.6 else (None, None)

    actual = scan(spark, texts, "license", "dice", templates=templates, min_dice=0.6)
    assert actual == [find_best_match(text) for text in texts]


def test_edge_case_texts_match_no_license(spark):
    result = scan_licenses(documents(spark, make_edge_case_texts())).select(
        "license", "dice", "licenses"
    )
    assert collect_rows(result) == [(None, None, [])] * len(make_edge_case_texts())
