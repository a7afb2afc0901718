"""Tests for license detection. All copyright holders are fictional."""

import textwrap
from importlib.resources import files

from linkrank.llm import queries
from linkrank.llm.license_texts import ALL_RIGHTS_RESERVED, iter_known_licenses
from linkrank.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_stored_rows,
)

MIT, BSD = (
    next(
        text
        for name, text in iter_known_licenses()
        if name == spdx_id and len(text) > 500
    ).strip()
    for spdx_id in ("MIT", "BSD-3-Clause")
)


def test_matching_tolerates_formatting_and_spelling_but_not_changed_terms(spark):
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
    )
    bulleted = f"© 2031 Example. All rights reserved.\n{BSD.replace('1.', '*')}"
    cases = {
        f"MIT License\n\nCopyright (c) 2031 Example Ltd.\n\n{MIT}": (
            "MIT",
            "text",
            ["MIT"],
        ),
        textwrap.indent(textwrap.fill(respelled.upper(), 41), " * ").replace(
            "\n", "\r\n"
        ): ("MIT", "text", ["MIT"]),
        bulleted: ("BSD-3-Clause", "text", ["BSD-3-Clause", ALL_RIGHTS_RESERVED]),
        MIT.replace("free of charge", "for a fee"): (None, None, []),
        "Prose.\n\nReleased under the\nMIT licence\n\nMore prose.": (
            "MIT",
            "paragraph",
            ["MIT"],
        ),
        "Prose.\nAll rights reserved.\n// SPDX-License-Identifier: MPL-2.0": (
            "MPL-2.0",
            "line",
            [ALL_RIGHTS_RESERVED, "MPL-2.0"],
        ),
        "Prose.\nCopyright 2031 Example. Licensed under CC BY-SA 4.0.": (
            "CC-BY-SA-4.0",
            "line",
            ["CC-BY-SA-4.0"],
        ),
        "This is not released under the MIT License.": (None, None, []),
    }
    result_df = scan_licenses(make_documents_df(spark, enumerate(cases)))
    assert_same_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )
    assert "Python" not in get_physical_plan(result_df)


def read_license_file(name):
    return (
        files("linkrank.llm")
        .joinpath("license_files", f"{name}.txt")
        .read_text(encoding="utf-8")
    )


def test_detects_long_licenses_by_full_text(spark):
    names = [
        "Apache-2.0",
        "MPL-2.0",
        "CC0-1.0",
        "GPL-1.0-only",
        "GPL-2.0-only",
        "GPL-3.0-only",
    ]
    names += ["LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only"]
    apache = read_license_file("Apache-2.0")
    cases = {read_license_file(name): (name, "text") for name in names} | {
        apache.partition("APPENDIX")[0]: ("Apache-2.0", "text"),
        apache.partition("END OF TERMS")[0]: ("Apache-2.0", "text"),
        # The copyright holder and the altered term are fictional test data.
        apache.replace("[yyyy] [name of copyright owner]", "2031 Example Ltd."): (
            "Apache-2.0",
            "text",
        ),
        apache.replace("irrevocable", "revocable"): (None, None),
    }
    result_df = scan_licenses(make_documents_df(spark, enumerate(cases))).select(
        "doc_id", "license", "scope"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_edge_cases_return_one_row_per_id(spark):
    result_df = scan_licenses(make_documents_df(spark, make_edge_case_rows()))
    assert_same_rows(
        result_df,
        [(doc_id, None, None, []) for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]],
    )


def test_supports_custom_license_catalog(spark):
    entries = [("House", "Read, but do not copy!"), ("Void", None)]
    catalog_df = spark.createDataFrame(entries, "license STRING, text STRING")
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "read but DO NOT copy"), (2, MIT), (3, "")]),
        catalog_df,
    )
    assert_same_rows(
        result_df.select("doc_id", "license"), [(1, "House"), (2, None), (3, None)]
    )


def test_detects_all_notices_in_corpus(spark, corpus):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    expected = {
        doc_id: sorted({notices[line] for line in text.split("\n") if line in notices})
        for doc_id, text in read_stored_rows(corpus, "documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                queries.document_licenses(spark, corpus).select("doc_id", "licenses")
            )
        )
        == expected
    )
