import random
import textwrap
from itertools import pairwise, product

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose
from tests.support import executed_plan
from wardrisk.llm.license_templates import Template, default_templates
from wardrisk.llm.licenses import scan_licenses

FULL_TEXTS = {
    template.license: template.text
    for template in reversed(default_templates())
    if template.kind == "text"
}


def brute_force_license_matches(
    words: list[str], templates: list[Template], threshold: float
) -> list[tuple]:
    """Score every span against every template and return the best matches as (first word, last word, license, Dice)."""
    bigrams = list(pairwise(words))
    matches = []
    covered = set()
    selected = []
    for template, first in product(templates, range(len(bigrams))):
        template_bigrams = set(pairwise(template.text.split()))
        ends = [
            end
            for end in range(len(bigrams), first, -1)
            if bigrams[end - 1] in template_bigrams
        ]
        sizes = [
            (
                len(set(bigrams[first:end]) & template_bigrams),
                len(set(bigrams[first:end])),
            )
            for end in ends
        ]
        scores = [2 * shared / (size + len(template_bigrams)) for shared, size in sizes]
        if (dice := max(scores, default=0)) >= threshold:
            best_idx = scores.index(dice)
            is_run_start = bigrams[first] in template_bigrams and (
                first == 0 or bigrams[first - 1] not in template_bigrams
            )
            matches.append(
                (
                    not is_run_start,
                    -sizes[best_idx][0] * dice,
                    template.license,
                    first,
                    ends[best_idx],
                    dice,
                )
            )
    for is_dominated, _, license_id, first, last, dice in sorted(matches):
        if is_dominated:
            assert any(
                not other[0]
                and other[2] == license_id
                and other[3] < last
                and other[5] >= dice
                for other in matches
            )
        elif 2 * len(covered.intersection(range(first, last + 1))) < last + 1 - first:
            covered.update(range(first, last + 1))
            selected.append((first, last, license_id, dice))
    return sorted(selected)


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_matches_brute_force_scoring(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i:02}" for i in range(40)]
    source_words = rng.choices(vocabulary, k=70)
    template_words = [
        source_words[start : start + rng.randint(3, 30)]
        for start in rng.choices(range(40), k=12)
    ]
    templates = [
        Template(f"L{i}", "permissive", " ".join(words))
        for i, words in enumerate(template_words)
    ]
    quotes = (
        sum(rng.sample([*template_words, vocabulary[:9]], 3), []) for _ in range(40)
    )
    texts = [
        [word if rng.random() < 0.95 else rng.choice(vocabulary) for word in quote]
        for quote in quotes
    ]
    matches_per_doc = collect_by_doc_id(
        scan_licenses(documents(spark, map(" ".join, texts)), templates, threshold),
        "matches",
    )
    word_spans = [
        [
            (match.start // 4, match.end // 4, match.license, match.dice)
            for match in matches
        ]
        for matches in matches_per_doc
    ]
    assert sum(map(len, word_spans)) > 40
    assert word_spans == [
        brute_force_license_matches(words, templates, threshold) for words in texts
    ]


def test_detects_every_embedded_template_and_treats_bare_names_as_mentions(spark):
    templates = default_templates()
    result_df = scan_licenses(
        documents(
            spark,
            [
                f"{prose(1, 40)} {template.text} {prose(2, 40)}"
                for template in templates
            ],
        )
    )
    for template, actual in zip(
        templates,
        collect_by_doc_id(result_df, "licenses", "terms", "mentions"),
        strict=True,
    ):
        assert actual == (
            ([], None, [template.license])
            if template.kind == "name"
            else ([template.license], template.terms, [])
        )
    assert "Exchange" not in executed_plan(result_df)


def test_distinguishes_full_texts_when_concatenated_or_missing_appendices(spark):
    pairs = [
        ("LGPL-3.0", "GPL-3.0"),
        ("GPL-2.0", "LGPL-2.1"),
        ("MIT", "Apache-2.0"),
        ("BSD-3-Clause", "BSD-2-Clause"),
    ]
    cases = {
        "\n".join(map(FULL_TEXTS.get, names)): sorted(names)
        for names in [*pairs, FULL_TEXTS]
    }
    cases |= {
        FULL_TEXTS[name].partition("END OF TERMS")[0]: [name]
        for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0")
    }
    result_df = scan_licenses(documents(spark, cases))
    assert collect_by_doc_id(result_df, "licenses", "mentions") == [
        (names, []) for names in cases.values()
    ]


def test_parses_every_license_in_spdx_expression(spark):
    cases = {
        "MIT AND GPL-2.0": (["GPL-2.0", "MIT"], "copyleft"),
        "(mit OR Apache-2.0) and(ISC) */ int x;": (
            ["Apache-2.0", "ISC", "MIT"],
            "permissive",
        ),
        "GPL-2.0+ WITH Linux-syscall-note OR LGPL-2.1-or-later.": (
            ["GPL-2.0", "LGPL-2.1"],
            "copyleft",
        ),
        "CC-BY-NC-4.0 OR LicenseRef-Own\nAND more": (
            ["CC-BY-NC-4.0", "LicenseRef-Own"],
            "unknown",
        ),
        "": ([], None),
    }
    result_df = scan_licenses(
        documents(
            spark,
            [f"/* é SPDX-License-Identifier: {expression}" for expression in cases],
        )
    )
    assert collect_by_doc_id(result_df, "licenses", "terms") == list(cases.values())
    assert [
        tuple(match[:3]) for match in collect_by_doc_id(result_df, "matches")[0]
    ] == [(30, 33, "MIT"), (38, 45, "GPL-2.0")]


def test_distinguishes_grants_from_mentions(spark):
    cases = {
        "Released under the MIT License, which is shorter than the GNU GPL v3.": (
            ["MIT"],
            ["GPL-3.0"],
        ),
        "This is not licensed under the Apache License, Version 2.0.": (
            [],
            ["Apache-2.0"],
        ),
        "Author: nobody. License: CC BY 4.0, mostly.": (["CC-BY-4.0"], []),
        "# The MIT License (MIT)\n\nSee the website.": (["MIT"], []),
        "We argued about the GNU General Public License.\n\n2. The next section": (
            [],
            ["GPL"],
        ),
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses", "mentions"
    ) == list(cases.values())


def test_full_text_matching_tolerates_edits_rewrapping_and_comment_markers(spark):
    templates = [
        template for template in default_templates() if len(template.text) > 400
    ]
    texts = [
        " ".join(
            [*template.text.split()[:10], "changed", *template.text.split()[11:]]
        ).upper()
        for template in templates
    ]
    result_df = scan_licenses(
        documents(
            spark, [textwrap.indent(textwrap.fill(text, 50), " * ") for text in texts]
        )
    )
    for template, matches in zip(
        templates, collect_by_doc_id(result_df, "matches"), strict=True
    ):
        assert [match.license for match in matches] == [template.license] and matches[
            0
        ].dice > 0.9


def test_identifies_notices_and_their_offsets(spark):
    cases = {
        "é😀 Licenced under CC BY-NC 4.0.": ["Licenced under CC BY-NC 4.0"],
        "Released under MIT licence\nAll rights reserved.": [
            "Released under MIT licence",
            "All rights reserved",
        ],
        "Licensed under the Foo License, with all the rights of a public trustee.": [],
        f"{prose(1, 200_000)}\nGNU GPL v3": ["GNU GPL v3"],
        "so ends this text: All rights": [],
        "reserved, so the next begins": [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    result_df = scan_licenses(documents(spark, cases).coalesce(1))
    matched_texts = [
        [text[start:end] for start, end, *_ in spans]
        for text, spans in zip(cases, collect_by_doc_id(result_df, "matches"))
    ]
    assert matched_texts == list(cases.values())
    assert collect_by_doc_id(result_df, "licenses", "terms")[:4] == [
        (["CC-BY-NC-4.0"], "restricted"),
        (["LicenseRef-All-Rights-Reserved", "MIT"], "reserved"),
        ([], None),
        (["GPL-3.0"], "copyleft"),
    ]


def test_does_not_infer_license_version(spark):
    cases = {
        "See the GNU General Public License for details.": ["GPL"],
        "GNU General Public License, version 3.\nSee the GNU General Public License for details.": [
            "GPL-3.0"
        ],
        "Creative Commons Attribution-NonCommercial 3.0": ["CC-BY-NC"],
        "Released under the Apache License.": ["Apache"],
        "Send me a cc by mail.": [],
    }
    results = collect_by_doc_id(
        scan_licenses(documents(spark, cases)), "licenses", "mentions"
    )
    assert [granted + mentioned for granted, mentioned in results] == list(
        cases.values()
    )


def test_detects_notice_among_phrases_of_longer_license(spark):
    text = "This program is free software: you can redistribute it under the terms of the GNU GPL version 2."
    assert collect_by_doc_id(scan_licenses(documents(spark, [text])), "licenses") == [
        ["GPL-2.0"]
    ]


def test_all_rights_reserved_in_copyright_line_does_not_override_license(spark):
    text = next(
        template.text
        for template in default_templates()
        if template.license == "BSD-2-Clause" and len(template.text) > 400
    )
    result_df = scan_licenses(
        documents(spark, [f"Copyright 2020 Somebody. All rights reserved.\n\n{text}"])
    )
    assert collect_by_doc_id(result_df, "licenses", "terms") == [
        (["BSD-2-Clause"], "permissive")
    ]


def test_ties_break_by_name_and_empty_template_list_matches_nothing(spark):
    docs = documents(spark, ["free for all uses"])
    templates = [Template(name, "permissive", "Free for all uses") for name in "BA"] + [
        Template("C", "reserved", "")
    ]
    assert collect_by_doc_id(scan_licenses(docs, templates), "licenses") == [["A"]]
    assert collect_by_doc_id(scan_licenses(docs, []), "licenses") == [[]]
