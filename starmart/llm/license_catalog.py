"""License catalogs: DataFrames of ``license_id`` and ``text`` or ``canonical_sha256``, with one row per text variant."""

from __future__ import annotations

from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import create_literal_df

# Prefixes and license names that are combined to generate one-line notices.
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
LICENSE_NAMES = {
    "AGPL-3.0-only": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "GPL-2.0-only": "the GNU General Public License, version 2",
    "GPL-3.0-only": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-3.0-only": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
} | {
    f"CC-{terms}-{version}": f"CC {terms} {version}"
    for terms, version in product(
        ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"), ("2.0", "3.0", "4.0")
    )
}
ALL_RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved")
# Canonical digests of the full long license texts shipped by Debian. Apache is listed with and without its appendix.
# If canonicalization changes, rescan those files to regenerate the digests.
LONG_LICENSE_DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572"),
    (
        "GFDL-1.2-only",
        "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552",
    ),
    (
        "GFDL-1.3-only",
        "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff",
    ),
    (
        "GPL-1.0-only",
        "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644",
    ),
    (
        "GPL-2.0-only",
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
    ),
    (
        "GPL-3.0-only",
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
    ),
    (
        "LGPL-2.0-only",
        "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af",
    ),
    (
        "LGPL-2.1-only",
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141"),
    ("MPL-2.0", "e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363"),
)


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of common short license texts, standard headers of some long licenses, and one-line notices."""
    files = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    notices = [
        (license_id, f"{grant} {name}")
        for grant in GRANT_PHRASES
        for license_id, name in LICENSE_NAMES.items()
    ]
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in dict(texts) | LICENSE_NAMES
    ]
    return create_literal_df(
        spark,
        [*texts, *notices, *spdx_tags, ALL_RIGHTS_RESERVED],
        "license_id string, text string",
    )


def build_long_license_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of common long licenses, identified by their full-text digests."""
    return create_literal_df(
        spark, LONG_LICENSE_DIGESTS, "license_id string, canonical_sha256 string"
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder containing one ``<license_id>.txt`` file per license."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license_id"), F.col("value").alias("text"))
