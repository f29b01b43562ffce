import random
import re

import pytest

from gustline.llm.license_templates import LicenseTemplate
from gustline.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)


def word_bigrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    return list(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_filtered_scan_matches_brute_force(spark, threshold):
    rng = random.Random(7)

    def make_text(n_words):
        return " ".join(rng.choices("abcdefgh", [9, 7, 5, 3, 2, 1, 1, 1], k=n_words))

    templates = [
        LicenseTemplate(f"t{n}", "all", make_text(rng.randint(2, 16)))
        for n in range(25)
    ]
    rows = list(
        enumerate(
            [*(make_text(rng.randrange(200)) for _ in range(60)), *EDGE_CASE_TEXTS]
        )
    )
    scan = scan_licenses(documents(spark, rows), templates, threshold, phrases={})
    expected = []
    for doc_id, text in rows:
        bigrams = word_bigrams(text)
        for start in range(0, len(bigrams), scan.block_words // 2):
            for template_id, template in enumerate(templates):
                template_bigrams = set(word_bigrams(template.text))
                containment = len(
                    template_bigrams & set(bigrams[start : start + scan.block_words])
                ) / len(template_bigrams)
                if containment >= threshold:
                    expected.append((doc_id, start, template_id, containment))
    matches_df = scan.matches.select("doc_id", "first_word", "template", "containment")
    assert expected and sorted_rows(matches_df) == sorted_rows(expected)


def test_labels_common_license_notices(spark):
    # Synthetic notices. The third is deliberately reworded and split across lines.
    labels = {
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3",
        "# Redistribution and use in source or binary forms, with or\n# without modification, are "
        "permitted provided that the following\n# conditions are met": "bsd",
        "GNU Lesser General Public License. (c) Nobody, ALL RIGHTS RESERVED": (
            "all-rights-reserved,lgpl"
        ),
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "the license under which MIT was released": "",
    }
    rows = [
        (n, f"{generate_text(n, 61)}\n{notice}\n{generate_text(n, 90)}")
        for n, notice in enumerate(labels)
    ]
    summary = (
        scan_licenses(documents(spark, rows)).summary().orderBy("doc_id").collect()
    )
    assert [row.labels for row in summary] == list(labels.values())
    assert [row.score for row in summary] == [1, 1, 0.9, 1, 1, 0]


def test_phrase_positions_in_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, "cc by"),
        (3, "nc cc_by-NC;cc\nby nc éunder the mit license apache license, version 2.0"),
        (None, "w " * 100_000 + "under the MIT license"),
        *[(4, "cc by nc")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows, 1), "row_id", "labels", "tokens", "n_words"
    )
    assert sorted_rows(
        scan_licenses(docs_df).summary().drop("labels", "score")
    ) == sorted_rows(
        [
            (1, 0, 0, None, None, ""),
            (2, 2, 0, None, None, ""),
            (3, 16, 3, 1, 11, "apache-2,cc-by-nc"),
            (None, 100_004, 1, 100_000, 100_000, "mit"),
            *[(4, 3, 1, 0, 0, "cc-by-nc")] * 2,
        ]
    )


def test_empty_table_and_no_templates(spark):
    assert scan_licenses(documents(spark, [])).summary().count() == 0
    phrase_only_scan = scan_licenses(documents(spark, [(1, "cc by nc")]), templates=[])
    assert phrase_only_scan.summary().first().labels == "cc-by-nc"
