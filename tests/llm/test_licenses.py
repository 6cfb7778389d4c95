"""Tests for licence digest matching: formatting differences are ignored, changes to the terms are not."""

from hashlib import sha256
from pathlib import Path
from textwrap import fill

import pytest

from starmart.llm.license_catalog import (
    LONG_LICENSE_DIGESTS,
    build_license_catalog,
    read_licenses,
)
from starmart.llm.licenses import scan_licenses
from starmart.llm.queries import document_licenses, read_table
from starmart.session import create_literal_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples

DEBIAN_LICENSES = Path("/usr/share/common-licenses")


@pytest.fixture(scope="module")
def full_texts(spark) -> dict[str, str]:
    return {
        license_id: text
        for license_id, text in collect_tuples(build_license_catalog(spark))
        if "\n" in text
    }


def collect_license_matches(spark, texts, catalog_df=None) -> list[tuple]:
    matches_df = scan_licenses(
        make_documents_df(spark, list(enumerate(texts))), catalog_df
    )
    return collect_tuples(matches_df.orderBy("doc_id").select("license_id", "notices"))


def test_each_catalog_text_matches_its_license_id(spark, either_join):
    license_ids, texts = zip(*collect_tuples(build_license_catalog(spark)))
    assert (
        tuple(license_id for license_id, _ in collect_license_matches(spark, texts))
        == license_ids
    )


def test_matching_ignores_formatting_spelling_and_copyright_lines(spark, full_texts):
    mit = full_texts["MIT"]
    bsd = full_texts["BSD-3-Clause"]
    # The copyright holders are fictional.
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Example Ltd\r\n{mit.upper()}",
        f"/*\n * © Example Ltd\n{fill(mit, 31, initial_indent=' * ', subsequent_indent=' * ')}\n */",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        mit.replace("above copyright", "above\ncopyright"),
        f"Copyright 1999, 2004 A. Nobody\nAll rights reserved.\n{bsd.replace('holder', 'owner')}",
        bsd.replace("1. ", "(a) ").replace("2. ", "* ").replace("3. ", "iii. "),
    ]
    assert [
        license_id for license_id, _ in collect_license_matches(spark, variants)
    ] == ["MIT"] * 4 + ["BSD-3-Clause"] * 2


def test_modified_terms_do_not_match(spark, full_texts):
    mit = full_texts["MIT"]
    modified_texts = [
        mit.replace("free of charge", "for a fee"),
        f"{mit}\nNot for commercial use.",
        mit[:-40],
    ]
    assert (
        collect_license_matches(
            spark, [*modified_texts, "Not released under the MIT License."]
        )
        == [(None, [])] * 4
    )


def test_detects_notices_on_any_line_of_long_text(spark):
    notice = "Released under the MIT licence"
    text = f"{notice}\n{LONG_TEXT}\n# SPDX-License-Identifier: 0BSD\n{notice.upper()}."
    assert collect_license_matches(spark, [text]) == [(None, ["0BSD", "MIT"])]


def test_computes_digest_for_every_edge_case_row(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    matches_df = scan_licenses(docs_df, carry=["count"])
    assert collect_multiset(matches_df.select("doc_id", "count")) == collect_multiset(
        docs_df.select("doc_id", "count")
    )
    digests = dict(collect_tuples(matches_df.select("doc_id", "canonical_sha256")))
    assert digests[901] == digests[902] == digests[903] == sha256(b"").hexdigest()
    assert digests[906] == sha256(b"arowthatcametwice").hexdigest()
    assert matches_df.filter("license_id IS NOT NULL OR size(notices) > 0").count() == 0
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_handles_catalog_with_duplicate_digests_nulls_or_no_rows(spark):
    rows = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        (None, "other"),
        ("C", None),
        ("D", "..."),
    ]
    catalog_df = with_conflicting_columns(
        create_literal_df(spark, rows, "license_id string, text string")
    )
    assert collect_license_matches(
        spark, ["Do as\nyou like!", "other", ""], catalog_df
    ) == [("A", []), (None, []), (None, [])]
    assert collect_license_matches(spark, ["other"], catalog_df.limit(0)) == [
        (None, [])
    ]


def test_accepts_catalog_with_digests_instead_of_texts(spark):
    digest = sha256(b"useitkindly").hexdigest()
    rows = [("Own-1.0", digest.upper()), (None, digest), ("Lost", None)]
    catalog_df = create_literal_df(
        spark, rows, "license_id string, canonical_sha256 string"
    )
    assert collect_license_matches(
        spark, ["Use it,\nkindly.", "Use it."], catalog_df
    ) == [("Own-1.0", []), (None, [])]
    with pytest.raises(ValueError, match="text or canonical_sha256"):
        collect_license_matches(spark, ["Use it."], catalog_df.select("license_id"))


@pytest.mark.skipif(
    not DEBIAN_LICENSES.is_dir(), reason="needs the licence texts of a Debian system"
)
def test_matches_full_text_of_long_licenses(spark):
    texts = {
        file.name: file.read_text(encoding="utf-8")
        for file in DEBIAN_LICENSES.iterdir()
    }
    apache = texts["Apache-2.0"]
    # The copyright holder is fictional.
    texts["filled in"] = apache.replace(
        "[yyyy] [name of copyright owner]", "2020 Example Ltd"
    ).replace("http", "https")
    texts["no appendix"] = apache.partition("APPENDIX")[0]
    texts["changed"] = apache.replace("irrevocable", "revocable")
    matches = {
        name: license_id
        for name, (license_id, _) in zip(
            texts, collect_license_matches(spark, texts.values())
        )
    }
    assert set(matches.values()) >= set(dict(LONG_LICENSE_DIGESTS))
    assert [matches[name] for name in ("filled in", "no appendix", "changed")] == [
        "Apache-2.0",
        "Apache-2.0",
        None,
    ]
    assert (matches["GPL-2"], matches["LGPL-2.1"]) == ("GPL-2.0-only", "LGPL-2.1-only")


def test_reads_catalog_from_directory(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use it\nkindly.\n")
    assert collect_license_matches(
        spark, ["use it, kindly"], read_licenses(spark, str(tmp_path))
    ) == [("Own-1.0", ["Own-1.0"])]


def test_job_finds_documents_with_license_notice(spark, sample):
    texts = collect_tuples(
        read_table(spark, sample, "documents").select("doc_id", "text")
    )
    expected = {
        doc_id
        for doc_id, text in texts
        if "Released under the MIT License." in text.splitlines()
    }
    notices_by_doc_id = dict(
        collect_tuples(document_licenses(spark, sample).select("doc_id", "notices"))
    )
    assert len(notices_by_doc_id) == len(texts)
    assert (
        {
            doc_id
            for doc_id, notices in notices_by_doc_id.items()
            if "MIT" in notices.split(",")
        }
        == expected
        != set()
    )
