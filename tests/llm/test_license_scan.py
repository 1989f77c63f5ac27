"""Tests that licence detection tolerates formatting changes but rejects modified terms."""

import hashlib
import re
import textwrap
from importlib.resources import files

import pytest

from billweave.llm.license_scan import scan_licenses
from billweave.llm.license_texts import RESERVED, TEXTS
from tests.llm.corpus import ODD_TEXTS, collect_by_id, documents

# The copyright holders are fictitious.
REFORMATTED = (
    "/* The MIT Licence\r\n * Copyright (c) 2031 Jo Example\r\n"
    + textwrap.indent(
        textwrap.fill(TEXTS["MIT"].upper().replace("SUBLICENSE", "sub-licence"), 16),
        " * ",
    )
    .replace('"', "”")
    .replace(" AND ", " & ")
)
BULLETED = "© Example Ltd\nAll rights reserved.\n" + re.sub(
    r"\d\. ", "- ", TEXTS["BSD-3-Clause"]
)
CASES = {
    **{text: (name, [name]) for name, text in TEXTS.items()},
    REFORMATTED: ("MIT", ["MIT"]),
    BULLETED.replace(" HOLDER OR", "\nOWNER OR"): ("BSD-3-Clause", ["BSD-3-Clause"]),
    TEXTS["MIT"].replace("free of charge", "for a fee"): (None, []),
    TEXTS["MIT"] + "The Software shall not be sold.": (None, []),
    "Intro\nReleased under the MIT License.\nlicenced under CC BY-NC 4.0\nAll rights reserved": (
        None,
        ["CC-BY-NC-4.0", RESERVED, "MIT"],
    ),
    "It is not released under the MIT License.": (None, []),
    "filler line\n" * 50_000
    + "SPDX-License-Identifier: Apache-2.0": (None, ["Apache-2.0"]),
    **dict.fromkeys(ODD_TEXTS, (None, [])),
    "Copyright 2031 Someone\n  Hello,\n\nWORLD -- licence licence!": (None, []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = collect_by_id(scan_licenses(documents(spark, list(CASES))))
    return {text: rows[doc_id] for doc_id, text in enumerate(CASES)}


def test_detects_full_license_texts_and_notice_lines(scanned):
    assert [(row.text_license, row.licenses) for row in scanned.values()] == list(
        CASES.values()
    )


def test_matches_long_licenses_on_full_text(spark):
    license_dir = files("billweave.llm") / "licenses"
    texts = {
        path.name.removesuffix(".txt"): path.read_text("utf-8")
        for path in license_dir.iterdir()
    }
    cases = {text: name for name, text in texts.items()}
    cases[textwrap.indent(texts["GPL-3.0-only"].replace("https:", "http:"), "# ")] = (
        "GPL-3.0-only"
    )
    cases[texts["Apache-2.0"].partition("APPENDIX")[0]] = "Apache-2.0"
    # This change to the licence terms is fictitious and exists only for this test.
    cases[texts["Apache-2.0"].replace("irrevocable", "revocable")] = None
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [rows[doc_id].text_license for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_digest_is_sha256_of_canonical_text(scanned):
    expected = hashlib.sha256(b"hello world license license").hexdigest()
    assert list(scanned.values())[-1].digest == expected
    assert scanned[None].digest is None and scanned[""].digest is None


def test_custom_catalogue_handles_ties_and_duplicate_rows(spark):
    catalogue_rows = [
        ("B", "Use freely."),
        ("A", "use, freely"),
        ("C", None),
        (None, "other"),
    ]
    catalogue_df = spark.createDataFrame(catalogue_rows, "license string, text string")
    docs_df = documents(
        spark, ["USE FREELY", "USE FREELY", "other", ""], [1, 1, 1, None]
    )
    assert sorted(
        row.licenses for row in scan_licenses(docs_df, catalogue_df).collect()
    ) == [[], [], ["A"]]


def test_handles_empty_input_and_uses_broadcast_join_without_python_udfs(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    result_df = scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Pandas|Arrow|RDD", plan
    )
