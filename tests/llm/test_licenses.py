import textwrap

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tierfolio.llm.license_rules import (
    CATEGORY_BY_LICENSE,
    GRANTED_LICENSE_PATTERNS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)
from tierfolio.llm.licenses import scan_licenses

# Abridged clauses from published licenses, with a fictitious copyright holder.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Ltd. and others. All rights reserved."
PERMISSION_CLAUSE = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:"
)
SOURCE_CLAUSE = (
    "* Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features of this software must name us."
)
ENDORSEMENT_CLAUSE = (
    "4. No name may be used to endorse or promote products derived from this software without "
    "permission."
)
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ALL WARRANTIES ARE DISCLAIMED.'
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software. The above copyright notice and this permission notice shall be included in all "
    "copies."
)
LGPL_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation, either "
    "version 2.1 of the License, or (at your option) any later version."
)


def header(*sentences: str) -> str:
    return (
        textwrap.indent(textwrap.fill(" ".join(sentences), 50), " * ")
        + "\n */\nint main() {}"
    )


CASES = [
    (
        header(
            COPYRIGHT_NOTICE,
            PERMISSION_CLAUSE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ),
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    (
        header(PERMISSION_CLAUSE, SOURCE_CLAUSE, BINARY_CLAUSE, WARRANTY_DISCLAIMER),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        header(
            PERMISSION_CLAUSE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            ADVERTISING_CLAUSE,
            ENDORSEMENT_CLAUSE,
        ),
        ["BSD-4-Clause"],
        "permissive",
    ),
    (
        header(
            PERMISSION_CLAUSE,
            BINARY_CLAUSE,
            SOURCE_CLAUSE,
            ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ),
        [],
        "unknown",
    ),
    (
        header(
            PERMISSION_CLAUSE,
            SOURCE_CLAUSE,
            "No redistribution for money.",
            BINARY_CLAUSE,
            WARRANTY_DISCLAIMER,
        ),
        [],
        "unknown",
    ),
    (header(MIT, WARRANTY_DISCLAIMER), ["MIT"], "permissive"),
    (header(LGPL_NOTICE, MIT), ["LGPL-2.1-or-later", "MIT"], "copyleft"),
    ("Ka lo\nReleased under the MIT Licence.\nMi ta.", ["MIT"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under the Creative Commons Attribution-ShareAlike License",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "This text is released into the public domain.",
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    ("ALL RIGHTS RESERVED", [ALL_RIGHTS_RESERVED], "proprietary"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("They lost their driving licence at MIT.", [], "unknown"),
    ("Der Hund mit dem Ball.", [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(
            documents(spark, [case[0] for case in CASES])
        ).collect()
    }


@pytest.mark.parametrize(("text", "licenses", "category"), CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text, licenses, category):
    assert (scanned[text].licenses, scanned[text].category) == (licenses, category)


def test_sentence_ids_are_in_document_order(scanned):
    expected = (
        "copyright reserved bsd-permission bsd-source bsd-binary bsd-endorsement as-is"
    )
    assert scanned[CASES[0][0]].sentence_ids == expected.split()


def test_rules_reference_only_known_sentences_and_licenses():
    referenced_ids = {token.rstrip("?") for _, rule in RULES for token in rule.split()}
    assert referenced_ids <= {*SENTENCE_PATTERNS, *GRANTED_LICENSE_PATTERNS}
    assert {license_id for license_id, _ in RULES} == CATEGORY_BY_LICENSE.keys()


def test_handles_edge_cases(spark):
    notice = "Released under the MIT License. "
    rows = [
        (1, None),
        (2, ""),
        (3, "ka lo " * 400_000 + notice),
        (None, notice * 3000),
        (None, notice * 3000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "licenses", "category", "sentence_ids"
    )
    result = scan_licenses(docs).drop("text").collect()
    assert [(row.licenses, row.category) for row in result] == [([], "none")] * 2 + [
        (["MIT"], "permissive")
    ] * 3
    assert_conflicting_columns_unchanged(result)
    assert scan_licenses(docs.limit(0)).collect() == []
