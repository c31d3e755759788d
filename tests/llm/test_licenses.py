"""Test the licence classifier on text not seen during training."""

from __future__ import annotations

import pytest

from larderlake.llm.license_texts import TEMPLATES
from larderlake.llm.licenses import find_licenses, train_license_model
from tests.llm.corpus import documents, random_text, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

UNSEEN_NOTICES = {
    "This project is licensed under the MIT License; see the LICENSE file.": "MIT",
    "Distributed under the MIT license.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");': "Apache",
    "The tool is licensed under the GNU General Public License, version 3.": "GPL",
    "Our parser is licensed under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License 3.": "AGPL",
    "Photos are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "User contributions licensed under CC BY-SA.": "CC-BY-SA",
    "This article is licensed under a Creative Commons Attribution 4.0 License.": "CC-BY",
    "© 2021 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "The code is released under the BSD license, like its parent.": "BSD",
}
UNSEEN_PROSE = [
    "She renewed her fishing license at the town hall.",
    "After MIT he worked for the general public health service.",
    "The Apache lived in the mountains under many chiefs.",
    "All seats in the front row are reserved, and rights of way apply.",
    "Licensed under a scheme of our own, which nobody has heard of.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(1, random_text(1, 40)), (2, None), (None, "")])
    )


def test_classifies_notices_by_family_and_ignores_prose(spark, model):
    template_labels = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    texts = [*UNSEEN_NOTICES, *UNSEEN_PROSE, *template_labels]
    actual = (
        find_licenses(documents(spark, enumerate(texts)), model)
        .filter("confirmed")
        .collect()
    )
    assert {
        row.notice: row.family for row in actual
    } == UNSEEN_NOTICES | template_labels
    assert all(
        0.5 < row.probability <= 1 - row.unknown_probability + 1e-9 for row in actual
    )


def test_prediction_without_similar_template_is_not_confirmed(spark, model):
    scrambled_df = documents(spark, [(1, "Affero GNU, AGPL: license; SPDX")])
    result_df = find_licenses(scrambled_df, model)
    assert_same_rows(result_df.select("family", "confirmed"), [("AGPL", False)])


def test_scans_all_paragraphs_of_edge_case_rows_without_shuffle(spark, model):
    two_notices = "Released under the MIT License.\nSome prose.\n\nAll rights reserved."
    long_text = f"{random_text(1, 20)}.\n" * 5000 + "All rights reserved."
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (3, two_notices), (3, two_notices), (None, long_text)],
    )
    result_df = find_licenses(with_clashing_columns(docs_df), model)
    assert_same_rows(
        result_df.select("doc_id", "paragraph", "family"),
        [(3, 0, "MIT"), (3, 2, "proprietary")] * 2 + [(None, 5000, "proprietary")],
    )
    assert "Exchange" not in get_executed_plan(result_df)
