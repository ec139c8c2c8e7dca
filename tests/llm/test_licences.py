import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from stintwise.llm import jobs
from stintwise.llm.known_licences import DIGESTS, TEXTS, known_licences
from stintwise.llm.licences import canonical_text, licence_digests, scan_licences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_canonical_text_normalises_formatting_and_spelling():
    raw_text = " * Copyright (C) 1999 Nobody\n * (a) “Sub-Licence” — Terms & https://X\n * 2. Copyright\n * owner"
    assert canonical_text(raw_text) == canonical_text(
        "sublicense terms and http x copyright holder"
    )
    assert (
        canonical_text("the above\ncopyright notice stays")
        == b"the above copyright notice stays"
    )


@pytest.fixture(scope="module")
def long_licences():
    """Return Debian's common licence texts keyed by file name, or skip if none are installed."""
    texts = {
        path.name: path.read_text(encoding="utf-8")
        for path in Path("/usr/share/common-licenses").glob("*")
    }
    return texts or pytest.skip("this system ships no licence files")


def test_digests_match_system_licence_files(spark, long_licences):
    split_texts = [
        text.partition("END OF TERMS AND CONDITIONS") for text in long_licences.values()
    ]
    computed_digests = {
        sha256(canonical_text("".join(parts[:n]))).hexdigest()
        for parts in split_texts
        for n in (1, 2, 3)
    }
    assert {digest for _, digest in DIGESTS} <= computed_digests
    assert len(licence_digests()) == len(dict(licence_digests()))

    apache = long_licences["Apache-2.0"].replace(
        "[yyyy] [name of copyright owner]", "2020 Nobody"
    )
    texts = [
        apache,
        textwrap.indent(long_licences["GPL-3"], "# "),
        apache.replace("irrevocable", "revocable"),
    ]
    actual = (
        scan_licences(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in actual] == [["Apache-2.0"], ["GPL-3.0-only"], []]


@pytest.mark.parametrize("width", [1, 37, 72, 100_000])
def test_canonical_text_ignores_line_wrapping(width):
    text = f"{TEXTS['BSD-3-Clause']} It means (i) this or (ii) that, as in section 7. See version 3. {TEXTS['MPL-2.0']}"
    wrapped = textwrap.fill(
        text,
        width,
        subsequent_indent=" * ",
        break_long_words=False,
        break_on_hyphens=False,
    )
    assert canonical_text(wrapped) == canonical_text(text)
    assert b"it means this or that as in section 7 see version 3" in canonical_text(
        wrapped
    )


def test_canonical_text_preserves_licence_terms_on_copyright_line():
    assert (
        canonical_text("(c) 2020 Nobody. Released under the MIT License.")
        == b"released under the mit license"
    )
    assert canonical_text(
        "Copyright (c) Nobody " + " ".join(TEXTS["ISC"].split())
    ) == canonical_text(TEXTS["ISC"])
    assert (
        canonical_text("Copyright 2020 Nobody. Not released under the MIT License.")
        == b""
    )


def test_each_canonical_text_maps_to_one_licence():
    pairs = {(canonical_text(text), licence) for licence, text in known_licences()}
    assert len(pairs) == len(dict(pairs))


def test_detects_licences_at_text_paragraph_and_line_level(spark, any_size):
    rewrapped = textwrap.fill(
        TEXTS["MIT"].upper(), 50, initial_indent="// ", subsequent_indent="// "
    )
    bsd = (
        TEXTS["BSD-3-Clause"].replace("\n2. ", "\n* ").replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (f"MIT Licence\n© 2020 Nobody\n{rewrapped}", [(1, "text", "MIT")]),
        (f"Copyright 2001-2004, Nobody\n{bsd}", [(1, "text", "BSD-3-Clause")]),
        (
            f"{generate_text(1, 50_000)}\n{TEXTS['MPL-2.0']}\nmore",
            [(3, "paragraph", "MPL-2.0")],
        ),
        (
            "code\r\n# SPDX-License-Identifier: GPL-2.0-or-later\r\ncode",
            [(2, "line", "GPL-2.0-or-later")],
        ),
        (TEXTS["MIT"].replace("free of charge", "for a fee"), []),
        ("Not released under the MIT License.", []),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    actual = (
        scan_licences(make_documents_df(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.matches)) for row in actual] == [
        matches for _, matches in cases
    ]


def test_handles_edge_case_rows_and_custom_catalogue(spark):
    df = make_documents_df(
        spark, [(1, "Ours, alone!"), (1, "Ours, alone!"), (None, None)]
    ).selectExpr("*", "1 AS digest")
    actual = (
        scan_licences(df, [("Own", "ours alone"), ("Empty", "...")])
        .drop("matches")
        .collect()
    )
    assert sorted(map(tuple, actual), key=str) == [
        (1, sha256(b"ours alone").hexdigest(), ["Own"]),
        (None, sha256(b"").hexdigest(), []),
    ]
    assert scan_licences(df.limit(0), []).collect() == []


def test_detects_licence_notices_in_sample_corpus(spark, sample_dir):
    actual = jobs.document_licences(spark, sample_dir).join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in actual.collect():
        assert row.licences == sorted(
            {NOTICES[line] for line in row.text.split("\n") if line in NOTICES}
        )
