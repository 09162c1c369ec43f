import random
import textwrap
from collections import defaultdict
from importlib.resources import files
from itertools import combinations_with_replacement

from adweave.llm.licence_catalogue import FULL_TEXTS, iter_known_texts
from adweave.llm.licences import builtin_catalogue, canonical_lines, scan_licences
from adweave.runtime import small_frame
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import rows

# The copyright holders in these tests are fictional.
COPYRIGHT = "Copyright (c) 2019-2024, Example Widgets & Sons"


def test_canonical_lines_normalizes_text():
    text = (
        f"# {COPYRIGHT}\n 2. The “Sub-Licence” & ＨＴＴＰＳ—link,\r\ncopyright owner\n"
    )
    assert canonical_lines(text + "© X. All rights reserved.") == [
        b"",
        b"thesublicenseandhttplink",
        b"copyrightholder",
        b"allrightsreserved",
    ]


def test_each_canonical_text_maps_to_one_licence():
    licences_by_text = defaultdict(set)
    for licence, _, text in iter_known_texts():
        licences_by_text[b"".join(canonical_lines(text))].add(licence)
    assert {len(licences) for licences in licences_by_text.values()} == {1}


def test_full_texts_match_when_reformatted_but_not_when_reworded(spark):
    def reformat(text: str) -> str:
        text = (
            text.replace("icense", "icence")
            .replace('"', "”")
            .replace("1. ", "(a) ")
            .upper()
        )
        text = "\n\n".join(
            textwrap.fill(paragraph, 60) for paragraph in text.split("\n\n")
        )
        return textwrap.indent(f"{COPYRIGHT}\nAll rights reserved.\n\n{text}", "// ")

    reworded = FULL_TEXTS["MIT"].replace("free of charge", "for a fee")
    docs_df = documents(
        spark, enumerate([*map(reformat, FULL_TEXTS.values()), reworded])
    )
    *reformatted_rows, reworded_row = rows(
        scan_licences(docs_df, builtin_catalogue(spark)).drop("matches")
    )
    for licence, (_, licences, terms) in zip(FULL_TEXTS, reformatted_rows, strict=True):
        assert {*licences} == {
            licence,
            "LicenseRef-All-Rights-Reserved",
        } and terms != "reserved"
    assert reworded_row[1:] == ([], None)


def test_detects_full_texts_embedded_in_longer_documents(spark):
    lines, expected = ["#!/bin/sh"], []
    for licence, text in FULL_TEXTS.items():
        lines += [f"# The terms of part {len(expected)}", f"# {COPYRIGHT}"]
        header = [f"# {line}" for line in text.strip().split("\n")]
        expected.append((len(lines) + 1, len(lines) + len(header), licence))
        lines += [*header, "make all"]
    script = "\n".join(lines)
    extended = FULL_TEXTS["MIT"].strip() + " But not for profit.\nmake all"
    docs_df = documents(spark, enumerate([script, extended]))
    actual = rows(scan_licences(docs_df, builtin_catalogue(spark)), "doc_id", "matches")
    assert [[(*match.values(),) for match in matches] for _, matches in actual] == [
        expected,
        [],
    ]


def test_long_licences_match_by_full_text_or_header(spark):
    names = """
        Apache-2.0 CC-BY-3.0 CC-BY-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 GPL-2.0 GPL-3.0 LGPL-2.1
        LGPL-3.0 MPL-2.0 Unlicense
    """.split()
    licence_dir = files("adweave.llm") / "licence_texts"
    texts = {
        name: (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        for name in names
    }
    cases = [(text, [name]) for name, text in texts.items()]
    for name in ("Apache-2.0", "GPL-3.0"):
        cases.append(
            ("".join(texts[name].partition("END OF TERMS AND CONDITIONS")[:2]), [name])
        )
    for name in ("GPL-2.0", "LGPL-2.1"):
        header = texts[name].split("<name of author>")[1].split("Also add")[0]
        cases.append((textwrap.indent(COPYRIGHT + header, "# ") + "make all", [name]))
    # This rewording is synthetic, not a real licence variant.
    cases.append(
        (texts["LGPL-3.0"].replace("You may convey", "You may not convey"), [])
    )
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    actual = rows(
        scan_licences(docs_df, builtin_catalogue(spark)), "doc_id", "licences"
    )
    assert [licences for _, licences in actual] == [licences for _, licences in cases]


def test_matches_equal_brute_force_over_all_line_ranges(spark):
    rng = random.Random(0)

    def make_random_text(num_words: int) -> str:
        separators = rng.choices([" ", "\n", "\n\n"], k=num_words)
        return "".join(
            rng.choice(["granting", "reserving"]) + sep for sep in separators
        )

    entries = [(f"L{i}", "permissive", make_random_text(2 + i % 5)) for i in range(12)]
    texts = [make_random_text(30) for _ in range(20)]
    expected = []
    for lines in map(canonical_lines, texts):
        nonempty_line_numbers = [
            line_number for line_number, line in enumerate(lines, 1) if line
        ]
        expected.append(
            sorted(
                (first, last, licence)
                for licence, _, licence_text in entries
                for first, last in combinations_with_replacement(
                    nonempty_line_numbers, 2
                )
                if b"".join(lines[first - 1 : last])
                == "".join(licence_text.split()).encode()
            )
        )
    catalogue_df = small_frame(
        spark, entries, "licence string, terms string, text string"
    )
    actual = rows(
        scan_licences(documents(spark, enumerate(texts)), catalogue_df),
        "doc_id",
        "matches",
    )
    assert all(expected)
    assert [
        [(*match.values(),) for match in matches] for _, matches in actual
    ] == expected


def test_notices_must_span_a_full_line_or_paragraph(spark):
    texts = [
        "A story.\nReleased under the MIT licence\nlicensed under CC BY-NC 4.0!",
        "A story.\n\nThis work is licensed under the GNU General\nPublic License, version 3.",
        "This is not released under the MIT License.",
        f"A story.\n{COPYRIGHT}. All rights reserved.",
    ]
    result = scan_licences(documents(spark, enumerate(texts)), builtin_catalogue(spark))
    result = rows(result, "doc_id", "terms", "matches")
    assert [
        (terms, [(*match.values(),) for match in matches])
        for _, terms, matches in result
    ] == [
        ("restricted", [(2, 2, "MIT"), (3, 3, "CC-BY-NC-4.0")]),
        ("copyleft", [(3, 4, "GPL-3.0")]),
        (None, []),
        ("reserved", [(2, 2, "LicenseRef-All-Rights-Reserved")]),
    ]


def test_handles_edge_case_rows_with_duplicate_and_null_catalogue_entries(spark):
    entries = [
        ("A", "permissive", "Word!"),
        ("B", "copyleft", "word"),
        ("C", None, None),
    ] * 2
    catalogue_df = small_frame(
        spark, entries, "licence string, terms string, text string"
    )
    actual = rows(
        scan_licences(documents(spark, make_edge_case_rows()), catalogue_df).drop(
            "matches"
        )
    )
    assert len(actual) == len(make_edge_case_rows())
    assert [row for row in actual if row[1:] != ([], None)] == [
        (2**63 - 1, ["A", "B"], "copyleft")
    ]
    assert rows(scan_licences(documents(spark, []), catalogue_df)) == []


def test_detection_is_robust_to_copyright_notices_holder_names_and_wrapping(spark):
    def collapse_whitespace(text: str) -> str:
        return " ".join(text.split())

    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    bsd_with_holder = bsd.replace("the copyright holder", "Acme\nInc.")
    gpl = (files("adweave.llm") / "licence_texts" / "GPL-3.0.txt").read_text(
        encoding="utf-8"
    )
    title, terms = gpl.partition("END OF TERMS AND CONDITIONS")[0].split(
        "Everyone is", 1
    )
    cases = {
        "Copyright 2020 Acme. Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "© Acme, released under the\nGNU GPL 2.\nmake all": ["GPL-2.0"],
        "Licensed under the GPL 3.": ["GPL-3.0"],
        f"{COPYRIGHT} {collapse_whitespace(mit)}": ["MIT"],
        f"MIT License {COPYRIGHT} {mit.strip()}": ["MIT"],
        f"{COPYRIGHT}. All rights reserved. {collapse_whitespace(bsd)}": [
            "BSD-3-Clause"
        ],
        collapse_whitespace(bsd): ["BSD-3-Clause"],
        bsd_with_holder: ["BSD-3-Clause"],
        bsd_with_holder.replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "ACME"): [
            "BSD-3-Clause"
        ],
        f"{title}Everyone is {collapse_whitespace(terms)} END OF TERMS AND CONDITIONS": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0"],
        "SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1"],
        # Synthetic negations and rewordings that must not match.
        "Copyright 2020 Acme. This is not licensed under CC BY-NC 4.0.": [],
        "Copyright 2020 Acme. Licensed under MIT for members only.": [],
        f"{COPYRIGHT} {collapse_whitespace(mit).replace('free of charge', 'for a fee')}": [],
        collapse_whitespace(bsd_with_holder).replace(
            "without specific", "with specific"
        ): [],
    }
    cases |= {
        textwrap.fill(collapse_whitespace(bsd), width): ["BSD-3-Clause"]
        for width in range(20, 90, 3)
    }
    result_df = scan_licences(
        documents(spark, enumerate(cases)), builtin_catalogue(spark)
    )
    assert [licences for _, licences in rows(result_df, "doc_id", "licences")] == [
        *cases.values()
    ]
