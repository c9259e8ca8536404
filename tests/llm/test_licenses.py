import random

import pytest

from starweave.llm.license_rules import (
    CATEGORIES,
    NOTICE_NAME_PATTERNS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)
from starweave.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_sorted_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# The copyright holders in these notices are fictional.
BSD = [
    "Copyright (c) 2001 Example Ltd. All rights reserved.\n\nRedistribution and use in source and binary forms, with\n"
    "or without modification, are permitted provided that the following conditions are met:\n",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions.\n",
    "2. Redistributions in binary form must reproduce the above copyright\n   notice, this list of conditions.\n",
    "3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or promote\n"
    "   products derived from this software without specific prior written permission.\n",
]
MIT = (
    "/* Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software.\n *\n"
    " * The above copyright notice and this permission notice shall be\n * included in all copies. */"
)
LICENSE_CASES = [
    ("".join(BSD), ["BSD-3-Clause"]),
    ("".join(BSD[:3]), ["BSD-2-Clause"]),
    (BSD[0] + BSD[2] + BSD[1], ["All-Rights-Reserved"]),
    ("".join(BSD[:3]) + generate_text(1) + "\n" + BSD[3], ["BSD-2-Clause"]),
    (MIT, ["MIT"]),
    (
        f"{generate_text(2)}\nReleased under the MIT License.\n{generate_text(3)}",
        ["MIT"],
    ),
    ("LICENSED!! UNDER!! THE!! APACHE!! LICENCE,!! VERSION!! 2.0.!!", ["Apache-2.0"]),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
    ),
    (
        "# you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "# License as published by the Free Software Foundation; either version 2.1 of the License",
        ["LGPL-2.1"],
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("// SPDX-License-Identifier: ISC\nint main() {}", ["ISC"]),
    ("Published under GPLv2", ["GPL-2.0"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
    ),
    ("All rights reserved.", ["All-Rights-Reserved"]),
    ("This is not licensed under the MIT License.", []),
    ("A talk about the GNU General Public License, provided by MIT students.", []),
    (
        "Released under the MIT License\nLicensed under CC BY 4.0. Released under the MIT License.",
        ["MIT", "CC-BY-4.0"],
    ),
    ("SPDX-License-Identifier: MIT AND GPL-3.0-only", ["MIT", "GPL-3.0"]),
    (
        "# SPDX-License-Identifier: (MPL-2.0 OR EPL-2.0) AND BSL-1.0\nimport this",
        ["MPL-2.0", "EPL-2.0", "BSL-1.0"],
    ),
    (
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note OR 0BSD */",
        ["GPL-2.0", "0BSD"],
    ),
    (
        "SPDX-License-Identifier: SSPL-1.0.\nSPDX-License-Identifier: LGPL-2.1-or-later",
        ["SSPL-1.0", "LGPL-2.1"],
    ),
    ("Dual licensed under the MIT and GPL licenses", ["MIT", "GPL"]),
    ("Released under the MIT, BSD, and GPL Licenses.", ["MIT", "BSD", "GPL"]),
    (
        "Licensed under the Apache License, Version 2.0 or the MIT license, at your option.",
        ["Apache-2.0", "MIT"],
    ),
    ("It is licensed under version 3 of the GNU General Public License", ["GPL-3.0"]),
    ("Released under the MIT License and the author thanks you.", ["MIT"]),
    (
        "GNU Free Documentation License\n Version 1.3, 3 November 2008\n\n Copyright (C) 2008 Example, Inc.\n"
        " Everyone is permitted to copy and distribute verbatim copies\n of this license document.",
        ["GFDL-1.3"],
    ),
    (
        "The contents are subject to the Mozilla Public License\nVersion 1.1. All Rights Reserved.",
        ["MPL-1.1"],
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return collect_by_id(
        scan_licenses(documents(spark, enumerate(text for text, _ in LICENSE_CASES)))
    )


@pytest.mark.parametrize("case", range(len(LICENSE_CASES)))
def test_detects_licenses_from_ordered_sentences(scanned, case):
    assert scanned[case].licenses == LICENSE_CASES[case][1]


def test_reports_matched_sentence_ids(scanned):
    assert scanned[0].sentence_ids == [
        "rights.reserved",
        "bsd.grant",
        "bsd.source",
        "bsd.binary",
        "bsd.endorsement",
    ]


def test_selects_most_restrictive_license_and_breaks_ties_by_position(spark):
    rows = [
        (1, f"{MIT} Licensed under CC BY-NC 4.0."),
        (2, f"Licensed under the Apache License, Version 2.0. {MIT}"),
    ]
    results = collect_by_id(scan_licenses(documents(spark, rows)))
    assert (results[1].license, results[1].category) == (
        "CC-BY-NC-4.0",
        "non-commercial",
    )
    assert (results[2].license, results[2].category) == ("Apache-2.0", "permissive")


def test_permissive_license_does_not_mask_others_in_same_notice(spark):
    tags = [
        "MIT AND GPL-3.0-only",
        "MIT AND SSPL-1.0",
        "SSPL-1.0 AND MPL-2.0",
        "MIT OR CC0-1.0",
    ]
    results = collect_by_id(
        scan_licenses(
            documents(
                spark, enumerate(f"SPDX-License-Identifier: {tag}" for tag in tags)
            )
        )
    )
    assert [results[doc_id].category for doc_id in range(4)] == [
        "copyleft",
        "unknown",
        "weak-copyleft",
        "permissive",
    ]


def reference_licenses(sequence: list[str | None], max_gap: int = 3) -> list[str]:
    """Match every rule at every position in a list of sentence IDs, where None marks an unrecognized sentence."""

    def find_match_end(sentences: tuple[str, ...], position: int) -> int | None:
        for i, expected_id in enumerate(sentences):
            for _ in range(max_gap if i else 0):
                position += sequence[position : position + 1] == [None]
            if sequence[position : position + 1] != [expected_id]:
                return None
            position += 1
        return position

    for rule in RULES:
        for start in range(len(sequence)):
            if end := find_match_end(rule.sentences, start):
                sequence[start:end] = [rule]
    licenses = list(
        dict.fromkeys(entry.license for entry in sequence if entry in RULES)
    )
    return [
        name for name in licenses if name != ALL_RIGHTS_RESERVED or len(licenses) == 1
    ]


def test_random_sentence_sequences_match_reference(spark):
    rng = random.Random(9)
    sentence_texts = {
        name: pattern
        for name, pattern in SENTENCE_PATTERNS.items()
        if "(" not in pattern
    } | {
        None: generate_text(0, 5).removesuffix("."),
        "bsd.endorsement": "No name may be used to endorse or promote products derived from this software",
        "mit.condition": "The above copyright notice and this permission notice shall be included in all copies",
        "notice.GPL-2.0": "Published under GPLv2",
    }
    rule_sequences = [
        rule.sentences for rule in RULES if set(rule.sentences) <= sentence_texts.keys()
    ]
    sequences = [
        [
            entry
            for rule_sequence in rng.choices(
                rule_sequences[:5] * 3 + rule_sequences, k=rng.randint(0, 3)
            )
            for name in rule_sequence
            for entry in [name] * rng.choice([0, 1, 1, 1, 1, 2])
            + [None] * rng.choice([0, 0, 0, 1, 3, 4])
        ]
        for _ in range(400)
    ]
    texts = (
        " ".join(f"{sentence_texts[name].capitalize()}." for name in sequence)
        for sequence in sequences
    )
    results = collect_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert [results[doc_id].licenses for doc_id in range(len(sequences))] == list(
        map(reference_licenses, sequences)
    )


def test_rules_use_exactly_the_defined_sentences_and_categories():
    assert {name for rule in RULES for name in rule.sentences} == {
        *SENTENCE_PATTERNS,
        *NOTICE_NAME_PATTERNS,
    }
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_edge_case_rows_have_no_license_and_long_texts_are_fully_scanned(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(4, 100_000) + " Released under the MIT License."),
    ]
    results = scan_licenses(with_conflicting_columns(documents(spark, rows))).collect()
    assert get_sorted_ids(results) == get_sorted_ids(rows)
    assert [row.license for row in results if row.doc_id == 1] == ["MIT"]
    assert all(
        row[1:] == (None, [], "unknown", []) for row in results if row.doc_id != 1
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    scan_licenses(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
