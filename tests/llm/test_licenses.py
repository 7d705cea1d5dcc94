"""Tests that license text is detected at any position without false positives."""

import random
import re
from itertools import product
from pathlib import Path

import pytest

from funnelhouse.llm import licenses
from funnelhouse.llm.license_texts import TEMPLATES, LicenseTemplate
from funnelhouse.llm.licenses import RetrievalConfig, scan_licenses
from tests.llm.samples import (
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def make_shingles(words):
    return set(zip(words, words[1:], words[2:]))


def test_detects_each_template_unambiguously_among_edge_case_rows(spark):
    texts = [
        f"{prose(n, n % 131)} {template.text.upper()} {prose(-n, 9)}"
        for n, template in enumerate(TEMPLATES)
    ]
    two_notice_text = f"{prose(1, 20_000)}\n// All rights reserved. Released under\n// the MIT license."
    extra_rows = [
        {"doc_id": -1, "text": two_notice_text},
        {"doc_id": -2, "text": "the MIT License is not ours"},
    ]
    docs = make_documents(spark, [*texts, *extra_rows, *make_edge_case_rows()])
    docs = with_conflicting_columns(docs, "license", "version", "words")
    results_by_id = {row.doc_id: row for row in scan_licenses(docs).collect()}
    assert {
        doc_id: (row.licenses, row.terms) for doc_id, row in results_by_id.items()
    } == {
        **{
            n: ([template.license], template.terms)
            for n, template in enumerate(TEMPLATES)
        },
        **{row["doc_id"]: ([], None) for row in [*extra_rows, *make_edge_case_rows()]},
        -1: (["All-Rights-Reserved", "MIT"], "permissive"),
    }
    assert [match[:2] for match in results_by_id[-1].matches] == [
        (20_000, 20_002),
        (20_003, 20_007),
    ]


def test_matches_passages_independently_at_any_distance(spark):
    license_texts = {template.license: template.text for template in TEMPLATES}
    names = (
        "GPL-2.0",
        "GPL-3.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "All-Rights-Reserved",
    )
    gpl2, gpl3, bsd2, bsd3, reserved = ((name, license_texts[name]) for name in names)
    notice = ("GPL-3.0", "licensed under the GNU General Public License, version 3.")
    pairs = [
        (gpl2, notice),
        (gpl2, gpl3),
        (bsd3, bsd2),
        (gpl2, gpl2),
        (reserved, reserved),
    ]
    texts, expected = [], []
    for pair, step, (prefix_length, gap) in product(
        pairs, (1, -1), [(90, 0), (29, 20), (0, 600)]
    ):
        words, matches = ["before"] * prefix_length, []
        for name, text in pair[::step]:
            license_words = re.findall(r"\w+", text)
            matches.append((len(words), len(words) + len(license_words) - 1, name))
            words += license_words + ["between"] * gap
        texts.append(" ".join(words))
        expected.append(matches)
    results = scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [[match[:3] for match in row.matches] for row in results] == expected


def test_detects_real_world_notices_and_ignores_unknown_versions(spark):
    notices = {
        "licensed under the Creative Commons Attribution-NonCommercial 4.0 Intl.": [
            "CC-BY-NC-4.0"
        ],
        "Licensed under the terms of the MIT license": ["MIT"],
        "// SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0"],
        "Text is available under CC BY-SA 3.0 unless otherwise noted": ["CC-BY-SA-3.0"],
        "published under the LGPLv2.1": ["LGPL-2.1"],
        "licensed under the GNU General Public License, version 4": [],
        "licensed under the Apache License, Version 2.5": [],
    }
    results = scan_licenses(make_documents(spark, notices)).orderBy("doc_id").collect()
    assert [row.licenses for row in results] == list(notices.values())


def test_identifies_system_license_files(spark):
    files = [
        file
        for file in Path("/usr/share/common-licenses").glob("*")
        if not file.is_symlink()
    ]
    if not files:
        pytest.skip("this system keeps no license texts")
    results = scan_licenses(
        make_documents(spark, [file.read_text() for file in files])
    ).collect()
    for row in results:
        [license_id] = set(row.licenses) - {"All-Rights-Reserved"}
        assert license_id in (
            files[row.doc_id].name + suffix
            for suffix in ("", ".0", "-1.0", "-3-Clause")
        )


def test_lsh_banding_matches_brute_force_search(spark):
    rng = random.Random(2)
    template_words = {
        f"L{n}": [f"w{n}x{k}" for k in range(3 + 4 * n)] for n in range(12)
    }
    template_words["twin"] = template_words["L3"]
    texts = [
        [
            "other" if rng.random() < 0.06 else word
            for words in rng.sample(list(template_words.values()), 4)
            for word in [*words, *["gap"] * rng.randint(150, 300)]
        ]
        for _ in range(60)
    ]

    def is_contained(words, text):
        shingles, size = make_shingles(words), len(words)
        overlaps = (
            shingles & make_shingles(text[start : start + size])
            for start in range(len(text))
        )
        return max(map(len, overlaps)) / len(shingles) >= 0.8

    expected = [
        sorted(
            name for name, words in template_words.items() if is_contained(words, text)
        )
        for text in texts
    ]
    templates = [
        LicenseTemplate(name, "copyleft", " ".join(template_words[name]))
        for name in template_words
    ]
    result_df = scan_licenses(
        make_documents(spark, map(" ".join, texts)), templates
    ).orderBy("doc_id")
    assert [row.licenses for row in result_df.collect()] == expected
    assert any("twin" in names for names in expected)


def test_edited_passages_match_iff_containment_meets_threshold(spark):
    rng = random.Random(1)
    template_words = {
        f"L{size}": [f"w{size}x{n}" for n in range(size)] for size in (12, 28, 53, 140)
    }
    filler = [word for words in template_words.values() for word in words[::-1]]
    texts, expected = [], {}
    for doc_id in range(200):
        name, words = rng.choice(list(template_words.items()))
        edited = ["other" if rng.random() < 0.07 else word for word in words]
        texts.append(
            " ".join([*filler[: doc_id % 70], "start", *edited, "end", *filler])
        )
        containment = len(make_shingles(words) & make_shingles(edited)) / (
            len(words) - 2
        )
        expected[doc_id] = [(name, containment)] * (containment >= 0.8)
    templates = [
        LicenseTemplate(name, "copyleft", " ".join(template_words[name]))
        for name in template_words
    ]
    results = scan_licenses(make_documents(spark, texts), templates).collect()
    matches = {
        row.doc_id: [(match.license, match.containment) for match in row.matches]
        for row in results
    }
    assert matches == expected
    assert 50 < sum(map(len, expected.values())) < 150


@pytest.mark.parametrize(
    ("size", "window", "similarity"), [(1, 4, 1 / 4), (10, 32, 8 / 34)]
)
def test_uses_minimum_band_count_for_target_recall(size, window, similarity):
    bands = RetrievalConfig().bands(size, window)
    assert (1 - similarity**2) ** bands <= 0.001 < (1 - similarity**2) ** (bands - 1)


def test_plan_has_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    scan_licenses(make_documents(spark, ["a b c"])).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_empty_documents_or_templates(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(make_documents(spark, ["a b c"]), []).collect() == [
        (0, [], None, [])
    ]
