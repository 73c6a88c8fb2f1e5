import random
import re
from functools import cache

import pytest

from rxspark.llm import licenses, queries
from rxspark.llm.license_templates import (
    ALL_TEMPLATES,
    NOTICE_TEMPLATES,
    FULL_LICENSE_TEXTS,
)
from rxspark.llm.licenses import count_required_bands, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    given_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_test_data_dir, rows

MIT = "Released under the MIT License."


@cache
def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def iter_matching_windows(text, template):
    """Yield the matched template shingles and template coverage for each text window that meets the match thresholds."""
    text_shingles = shingles(text)
    template_shingles = set(shingles(template))
    length = len(shingles(template))
    numeric_shingles = {
        shingle for shingle in template_shingles if re.search(r"\d", "".join(shingle))
    }
    starts = {
        i // max(length // 8, 1): i
        for i in reversed(range(len(text_shingles)))
        if text_shingles[i] in template_shingles
    }
    for start in starts.values():
        matched = template_shingles.intersection(
            text_shingles[start : start + length * 3 // 2 + licenses.SPAN_SLACK]
        )
        if len(matched) / len(template_shingles) >= 0.8 and (
            not numeric_shingles
            or len(matched & numeric_shingles) > len(numeric_shingles) / 2
        ):
            yield matched, len(matched) / len(template_shingles)


def compared_with_every_template(text):
    named_templates = (
        (name, template)
        for name, templates in ALL_TEMPLATES.items()
        for template in templates
    )
    hits = [
        (name, *window)
        for name, template in named_templates
        for window in iter_matching_windows(text, template)
    ]
    best_coverage = {}
    for name, matched, coverage in hits:
        if not any(
            matched <= other_matched and coverage < other_coverage
            for _, other_matched, other_coverage in hits
        ):
            best_coverage[name] = max(coverage, best_coverage.get(name, 0))
    return sorted(best_coverage.items())


def test_lsh_has_no_false_negatives_at_any_offset_or_with_one_word_changed(
    spark, like_a_cluster
):
    rng, texts = random.Random(0), []
    for notice in (
        notice for notices in NOTICE_TEMPLATES.values() for notice in notices
    ):
        for offset in range(8):
            words = notice.upper().split()
            if offset >= 4:
                words[rng.randrange(len(words))] = "changed"
            texts.append(
                " ".join(random_words(offset, offset))
                + "\n# "
                + "\n# ".join(words + random_words(notice, offset % 3 * 9))
            )
    actual = rows(scan_licenses(documents(spark, texts)), "doc_id", "matches")
    assert actual == [
        (n, compared_with_every_template(text)) for n, text in enumerate(texts)
    ]
    assert all(matches for n, matches in actual if n % 8 < 4)


def test_distinguishes_similar_licenses(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
        f"{MIT} All rights reserved.",
        "The license under which MIT released the rights is reserved for all.",
    ]
    actual = [
        names
        for _, names in rows(
            scan_licenses(documents(spark, texts)), "doc_id", "licenses"
        )
    ]
    assert actual == [
        ["GPL-3.0"],
        ["CC-BY-NC-4.0"],
        ["LicenseRef-All-Rights-Reserved", "MIT"],
        [],
    ]


def detect_licenses(spark, texts):
    return [
        names
        for _, names in rows(
            scan_licenses(documents(spark, list(texts))), "doc_id", "licenses"
        )
    ]


def test_detects_common_short_notice_variants(spark):
    cases = {
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "licensed under the terms of the MIT license": ["MIT"],
        "Distributed under the MIT license.": ["MIT"],
        "Released under the GPLv3.": ["GPL-3.0"],
        "the GNU General Public License, as published by the Free Software Foundation; either version 3": [
            "GPL-3.0"
        ],
        "Licensed under the GNU Affero General Public License v3.0": ["AGPL-3.0"],
        "Licensed under the GNU Lesser General Public License, version 2.1": [
            "LGPL-2.1"
        ],
        "Available under the 3-clause BSD license": ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under the Apache License 1.1": [],
        "Licensed under the GNU General Public License, version 1": [],
        "Licensed under the GNU Lesser General Public License, version 2": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": [],
        "licensed under the terms of the enclosed license": [],
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_full_license_matches_only_itself_and_is_detected_after_edits(spark):
    texts, expected = [], []
    for name, text in FULL_LICENSE_TEXTS.items():
        # These edits to the license texts are synthetic.
        edited_text = " ".join(
            "changed" if i % 30 == 5 else word for i, word in enumerate(text.split())
        )
        texts += [text, edited_text]
        expected.append(name)
    scanned = rows(scan_licenses(documents(spark, texts)))
    assert [matches for *_, matches in scanned] == list(
        map(compared_with_every_template, texts)
    )
    actual = [names for _, names, _ in scanned]
    assert actual[::2] == [[name] for name in expected]
    assert all(name in names for name, names in zip(expected, actual[1::2]))
    assert {"CC0-1.0", "GPL-3.0"} <= set(expected)


def test_ignores_scattered_phrases_but_detects_notice_next_to_full_license(spark):
    scattered = " ".join(
        [
            "Licensed under the GNU General",
            *random_words("gap", 100),
            "GNU General Public License version 3",
        ]
    )
    license_with_notice = (
        f"{FULL_LICENSE_TEXTS['GPL-3.0']} {NOTICE_TEMPLATES['LGPL-3.0'][0]}"
    )
    assert detect_licenses(spark, [scattered, license_with_notice]) == [
        [],
        ["GPL-3.0", "LGPL-3.0"],
    ]


def test_same_window_rule_applies_to_all_template_lengths(spark):
    templates = {str(size): random_words(size, size + 2) for size in (64, 65, 400)}
    texts = (
        " ".join([*words[:30], *random_words("gap", gap), *words[30:]])
        for gap in (60, 200)
        for words in templates.values()
    )
    result_df = scan_licenses(
        documents(spark, list(texts)),
        {name: [" ".join(words)] for name, words in templates.items()},
    )
    assert [names for _, names, _ in rows(result_df)] == [
        ["64"],
        ["65"],
        ["400"],
        [],
        [],
        ["400"],
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join([*random_words("book", 200_000), MIT])
    records = [
        *EDGE_CASE_TEXTS,
        (None, MIT),
        (20, long_text),
        (21, MIT),
        (21, MIT),
        (21, NOTICE_TEMPLATES["Unlicense"][0]),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, records), "words shingles row licenses band at"
        )
    )
    unmatched_rows = [(n, []) for n in range(len(EDGE_CASE_TEXTS))]
    assert rows(result_df, "doc_id", "licenses") == [
        (None, ["MIT"]),
        *unmatched_rows,
        (20, ["MIT"]),
        (21, ["MIT", "Unlicense"]),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_accepts_custom_templates_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    original_checkpoint = licenses.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(licenses, "checkpoint", checkpoint_spy)
    docs = documents(spark, ["Free for use in schools only.", MIT])
    assert rows(
        checkpoint_spy(scan_licenses(docs, {"Schools": ["for use in schools only"]})),
        "licenses",
    ) == [[], ["Schools"]]
    assert not re.search("Python|Arrow|Pandas", "".join(plans))
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, {"Short": ["MIT License"]})


@pytest.mark.parametrize(
    "piece, rows_per_band, similarity", [(1, 1, 1 / 8), (3, 2, 3 / 8), (5, 2, 4 / 9)]
)
def test_band_count_is_minimal_for_miss_probability(piece, rows_per_band, similarity):
    n_bands = count_required_bands(piece, 0.8, rows_per_band, 1e-6)
    miss_per_band = 1 - similarity**rows_per_band
    assert miss_per_band**n_bands <= 1e-6 < miss_per_band ** (n_bands - 1)


def test_license_scan_query_matches_brute_force(spark):
    expected = [
        (doc["doc_id"], compared_with_every_template(doc["text"]))
        for doc in given_documents("sf0.01")
    ]
    assert (
        rows(
            queries.license_scan(spark, get_test_data_dir("sf0.01")),
            "doc_id",
            "matches",
        )
        == expected
    )
    assert any(matches for _, matches in expected)
