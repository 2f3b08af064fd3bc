"""Tests for license scanning on notices not seen in training. All documents are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from claimcast.llm.license_model import train_license_model
from claimcast.llm.license_scan import scan_licenses
from claimcast.llm.queries import license_findings, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

NOTICES = {
    "This project is licensed under the terms of the MIT license.": "MIT",
    'LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE "LICENSE"); YOU MAY NOT': "Apache",
    "you can modify it under the terms of the GNU General Public License as published": "GPL",
    "The library is distributed under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Photo by a reader, licensed under CC BY-NC-ND 2.0": "CC-BY-NC",
    "These data are released under CC BY 4.0.": "CC-BY",
    "© 2020 Some Publisher. All Rights Reserved.": "proprietary",
    "The MIT license is shorter than the GNU General Public License.": "unknown",
    "Taxis in this city are licensed under the transport act.": "unknown",
    "reserved rights all, license MIT the under released": "unknown",
    "Licensed under the Imaginary Source License.": "unknown",
    "Released under the Eclipse Public License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(documents(spark, []))


def test_classifies_unseen_notices_and_ignores_incidental_mentions(spark, model):
    rows = scan_licenses(documents(spark, list(enumerate(NOTICES))), model).collect()
    assert {row.text: row.license for row in rows} == NOTICES
    assert all(0.5 <= row.probability <= 1 for row in rows if row.findings)


def test_scans_every_paragraph_of_long_document(spark, model):
    filler = [generate_text(random.Random(1), 100_000), ""]
    text = "\n".join(
        [*filler, "Released under the MIT License.", *filler, "All rights reserved."]
    )
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert [finding[:2] for finding in row.findings] == [(2, "MIT"), (5, "proprietary")]


def test_edge_case_rows_and_empty_input_produce_no_findings(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(None, text, None) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = (
        scan_licenses(docs, model)
        .select("kept", "license", "probability", "findings")
        .collect()
    )
    assert rows == [("mine", "unknown", None, [])] * docs.count()
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_report_matches_license_notices_in_large_corpus(spark, large_dir):
    phrase_by_family = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "General Public License",
        "CC-BY-NC": "CC BY-NC",
        "proprietary": "All rights reserved",
    }
    result = license_findings(spark, large_dir)
    texts = dict(
        read_table(spark, large_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, family)
        for doc_id, text in texts.items()
        for family, phrase in phrase_by_family.items()
        if re.search(phrase.replace(" ", r"\W+"), text, re.IGNORECASE)
    }
    actual = {
        (row.doc_id, finding.license)
        for row in result.collect()
        for finding in row.findings
    }
    assert len(expected) > 300 and len(actual ^ expected) <= 0.03 * len(expected)
    assert not uses_python_udf(result)
