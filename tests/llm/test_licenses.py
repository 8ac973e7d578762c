import random

import pytest

from tendertrace.llm.license_model import fit_license_model
from tendertrace.llm.licenses import scan_licenses, scan_paragraphs
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import sorted_rows, prose, table, with_clashing_columns

# Synthetic notices, worded differently from the catalogue's sentence templates.
LICENSE_NOTICES = {
    "Everything here comes with the MIT licence, so enjoy.": ("MIT", "MIT"),
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and\n"
    "associated documentation files (the 'Software'), to deal in it.": ("MIT", "MIT"),
    "(c) 2019 Nobody. All rights reserved. Shipped with the APACHE LICENSE, VERSION 2.0": (
        "Apache",
        "Apache-2.0",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": ("BSD", "BSD-3-Clause"),
    "We chose the GNU General Public License, version 2, for the kernel.": (
        "GPL",
        "GPL-2.0",
    ),
    "Covered by the GNU Lesser General Public License, version 3.": (
        "LGPL",
        "LGPL-3.0",
    ),
    "Servers fall under the GNU Affero General Public License.": ("AGPL", "AGPL-3.0"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL",
        "MPL-2.0",
    ),
    "Photo by Nobody, CC BY 4.0": ("CC-BY", "CC-BY-4.0"),
    "Photo by Nobody, CC BY-SA 4.0": ("CC-BY-SA", "CC-BY-SA-4.0"),
    "Shared as CC BY-NC 4.0, thanks!": ("CC-BY-NC", "CC-BY-NC-4.0"),
    "© 2024 Nobody Ltd. All Rights Reserved": ("Proprietary", "All-Rights-Reserved"),
}
NON_LICENSE_TEXTS = [
    "He lost his fishing license last year.",
    "Komm mit, wir gehen mit dem Hund.",
    "The Apache tribes reserved their rights to all the land.",
    "The general public prefers version 3.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_unseen_notices_and_ignores_non_license_text(spark, model):
    results = sorted(
        scan_licenses(
            table(spark, enumerate([*LICENSE_NOTICES, *NON_LICENSE_TEXTS])), model
        ).collect()
    )
    assert [(row.family, row.license) for row in results] == [
        *LICENSE_NOTICES.values(),
        *[("unknown", None)] * len(NON_LICENSE_TEXTS),
    ]
    assert all(
        0.5 <= row.probability <= 1 and row.similarity >= 0.8
        for row in results[: len(LICENSE_NOTICES)]
    )


def test_prediction_without_template_match_is_reported_as_unconfirmed(spark, model):
    docs = table(spark, [(1, "Licensed under the Mozilla Public License")])
    assert collect_sorted_rows(
        scan_paragraphs(docs, model).select("paragraph", "family", "confirmed")
    ) == [(0, "MPL", False)]
    assert collect_sorted_rows(
        scan_licenses(docs, model).select("family", "families", "n_unconfirmed")
    ) == [("unknown", [], 1)]


def test_first_grant_takes_precedence_over_later_mentions_and_all_rights_reserved(
    spark, model
):
    mention = "You may prefer the GNU Lesser General Public License as published by the Free Software Foundation."
    texts = [
        f"We chose the GNU General Public License, version 2, for the kernel.\n\n{mention}",
        "All rights reserved.\n\nEverything here comes with the MIT licence, so enjoy.",
    ]
    licenses_df = scan_licenses(table(spark, enumerate(texts)), model).select(
        "doc_id", "license", "families"
    )
    assert collect_sorted_rows(licenses_df) == [
        (0, "GPL-2.0", ["GPL", "LGPL"]),
        (1, "MIT", ["MIT", "Proprietary"]),
    ]


def test_scans_every_paragraph_of_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    long_text = prose(random.Random(1), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}.\r\n{long_text}\n\n{notice}"),
        (4, f"Hello.\n{notice}\n{notice}"),
        (4, f"Hello.\n{notice}\n{notice}"),
        (4, "Another text with that id."),
        (None, f"{notice}\nAll rights reserved."),
    ]
    results = scan_licenses(with_clashing_columns(table(spark, rows)), model).collect()
    assert sorted_rows((row.doc_id, row.families) for row in results) == sorted_rows(
        [
            (1, []),
            (2, []),
            (3, ["MIT"]),
            (4, ["MIT"]),
            (4, ["MIT"]),
            (4, []),
            (None, ["MIT", "Proprietary"]),
        ]
    )
    assert {
        (row.doc_id, row.paragraph) for row in results if row.families == ["MIT"]
    } == {(3, 2), (4, 1)}


def test_empty_input_has_no_licenses(no_docs, model):
    assert scan_licenses(no_docs, model).collect() == []
