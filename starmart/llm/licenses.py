"""Detect licenses by the digest of their canonical text.

Canonicalization lowercases the text, normalizes spelling, and strips punctuation, whitespace, list
markers, titles and copyright lines. The result is hashed and joined to the digests of known licenses,
so no text is shuffled. Matching is exact: changing a single word prevents a match. Each line is also
looked up individually to detect one-line notices inside other documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.license_catalog import (
    build_license_catalog,
    build_long_license_catalog,
)
from starmart.llm.rows import ROW, evaluate_once, select_row_and_text, unpack_row
from starmart.operators.joins import lookup_join, union_all
from starmart.storage.scratch import materialize

# Maps spelling variants used interchangeably in license texts to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
# These patterns expect lowercased lines. A wrapped sentence that merely starts with "copyright" must not match.
COPYRIGHT_LINE = r"^[^\p{L}\p{N}©(]*+(?:copyright[\s:]*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\)\s*+(?:[0-9]{4}|copyright\b))"
LIST_MARKER = r"^[^\p{L}\p{N}]*+(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
# Matches canonicalized heading lines that are not part of the license body.
HEADING = r"^(?:allrightsreserved|(?:the)?(?:mit|isc|zlib|bsd(?:[0-9]|zero)clause|bsd)license(?:mit|isc)?)$"


def scan_licenses(
    docs: DataFrame, catalog: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``canonical_sha256``, the full-text ``license_id`` and the sorted ``notices`` ids for each document.

    ``catalog`` needs ``license_id`` and either ``text`` or ``canonical_sha256``. It defaults to the
    union of ``build_license_catalog`` and ``build_long_license_catalog``. If several ids share a
    canonical text, the first in sort order is used. Catalog rows with a null id, or with neither
    words nor a digest, are ignored.

    Null and empty documents get the digest of the empty string and no license, and long documents
    are hashed in full. Every row gets a result, including duplicates and rows with a null id. Empty
    input returns no rows, and other columns are ignored unless listed in ``carry``.
    """
    if catalog is None:
        catalog = union_all(
            [
                build_license_catalog(docs.sparkSession),
                build_long_license_catalog(docs.sparkSession),
            ]
        )
    digest_lookup = _build_digest_lookup(catalog)
    hashed_docs = _compute_digests(select_row_and_text(docs, carry))
    candidates = F.posexplode(
        F.array_prepend("line_digests", F.col("text_digest"))
    ).alias("place", "digest")
    is_full_text = F.col("place") == 0
    matches = lookup_join(
        hashed_docs.select(ROW, "text_digest", candidates),
        digest_lookup,
        "digest",
        spread_by=["text_digest"],
    )
    doc_licenses = (
        matches.filter(is_full_text | F.isnotnull("license_id"))
        .groupBy(ROW, "text_digest")
        .agg(
            F.count_if(is_full_text).cast("int").alias("repeats"),
            F.collect_set(F.when(is_full_text, F.col("license_id"))).alias("entire"),
            F.collect_set(F.when(~is_full_text, F.col("license_id"))).alias("notices"),
        )
        .withColumn("repeat", F.explode(F.array_repeat(F.lit(0), "repeats")))
    )
    output_cols = {"license_id": F.get("entire", 0), "notices": F.sort_array("notices")}
    return unpack_row(
        doc_licenses, {"canonical_sha256": F.col("text_digest")} | output_cols
    )


def canonical_lines(text: Column) -> Column:
    """Canonicalize each line of ``text``, dropping copyright lines and lines that end up empty."""
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_WORDS), spellings[word]).otherwise(word)

    def canonicalize_line(line: Column) -> Column:
        words = F.split(F.regexp_replace(line, LIST_MARKER, ""), r"[^\p{L}\p{N}]+")
        return F.concat_ws("", F.transform(words, normalize_spelling))

    lines = F.split(F.regexp_replace(F.lower(text), "&", " and "), r"[\r\n]")
    return F.array_remove(
        F.transform(
            F.filter(lines, lambda line: ~line.rlike(COPYRIGHT_LINE)), canonicalize_line
        ),
        "",
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``line_digests`` and ``text_digest``, which excludes headings unless there is no other content."""
    body = F.concat_ws("", F.filter("lines", lambda line: ~line.rlike(HEADING)))
    full_text = F.when(F.col("body") != "", F.col("body")).otherwise(
        F.concat_ws("", "lines")
    )
    digests = {
        "text_digest": F.sha2(full_text, 256),
        "line_digests": F.transform("lines", lambda line: F.sha2(line, 256)),
    }
    with_lines = texts.withColumn(
        "lines", evaluate_once(canonical_lines(F.col("text")))
    )
    return (
        with_lines.withColumn("body", body)
        .withColumns(digests)
        .drop("text", "lines", "body")
    )


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    digests = []
    if "text" in catalog.columns:
        hashed_texts = _compute_digests(
            catalog.select("license_id", "text").dropna()
        ).filter(F.size("line_digests") > 0)
        digests.append(hashed_texts.selectExpr("license_id", "text_digest AS digest"))
    if "canonical_sha256" in catalog.columns:
        digests.append(
            catalog.selectExpr(
                "license_id", "lower(canonical_sha256) AS digest"
            ).dropna()
        )
    if not digests:
        raise ValueError("a catalogue needs the column text or canonical_sha256")
    return materialize(
        union_all(digests)
        .groupBy("digest")
        .agg(F.min("license_id").alias("license_id"))
    )
