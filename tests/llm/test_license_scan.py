"""Tests for license detection, using public license texts with a fictitious copyright holder."""

import re
import textwrap

from factorloom.llm.license_scan import find_licenses
from factorloom.llm.queries import document_licenses
from tests.llm.support import (
    by_id,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    read_shared_rows,
)
from tests.support import data_dir

BSD_PARAGRAPHS = [
    "Copyright (c) 2024 Example, Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED'
    " WARRANTIES ARE DISCLAIMED.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in"
    " the Software without restriction, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL THE AUTHORS BE LIABLE.',
]
GPL = [
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
    " option) any later version.",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU"
    " General Public License for more details.",
]
ONE_LINE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def format_block_comment(paragraphs: list[str]) -> str:
    return "\n *\n".join(
        textwrap.fill(text, 60, initial_indent=" * ", subsequent_indent=" * ")
        for text in paragraphs
    )


def test_detects_licenses_from_sentence_sequences(spark):
    restriction = "You need written permission to use it in a product."
    cases = {
        format_block_comment(BSD_PARAGRAPHS): (["BSD-3-Clause"], "permissive", 0),
        format_block_comment([*BSD_PARAGRAPHS[:4], BSD_PARAGRAPHS[5]]): (
            ["BSD-2-Clause"],
            "permissive",
            0,
        ),
        format_block_comment([*BSD_PARAGRAPHS[1:4], restriction, BSD_PARAGRAPHS[5]]): (
            [],
            "unknown",
            5,
        ),
        format_block_comment(
            [BSD_PARAGRAPHS[1], BSD_PARAGRAPHS[3], BSD_PARAGRAPHS[2], BSD_PARAGRAPHS[5]]
        ): ([], "unknown", 4),
        format_block_comment(MIT): (["MIT"], "permissive", 0),
        format_block_comment(MIT[:1]): ([], "unknown", 1),
        f"{format_block_comment(GPL)}\n{generate_text(0, 50_000)}\n{format_block_comment(MIT)}": (
            ["GPL-3.0-or-later", "MIT"],
            "copyleft",
            0,
        ),
        "Released under the MIT licence.\n" * 2_000: (["MIT"], "permissive", 0),
        "This is not licensed under the MIT License.": ([], "unknown", 1),
        "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os": (
            ["LGPL-2.1-or-later"],
            "copyleft",
            0,
        ),
        "Available under GPLv2.": (["GPL-2.0-only"], "copyleft", 0),
        "Distributed under the GNU GPL": (["GPL"], "copyleft", 0),
        "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
            ["MPL-2.0"],
            "copyleft",
            0,
        ),
        "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
            ["CC-BY-NC-SA-4.0"],
            "noncommercial",
            0,
        ),
        "LICENSED!! UNDER!! CC!! BY!! 3.0.!!": (["CC-BY-3.0"], "permissive", 0),
        "This text is released into the public domain.": (
            ["Public-Domain"],
            "public_domain",
            0,
        ),
        "Wir gehen mit dem Hund under the mit bridge.": ([], "none", 0),
    }
    rows_by_id = by_id(find_licenses(documents(spark, cases)))
    for doc_id, expected in enumerate(cases.values()):
        row = rows_by_id[doc_id]
        assert (row.licenses, row.category, row.n_unmatched) == expected, row.sentences


def test_detects_licenses_in_shared_documents_without_udfs_or_shuffles(spark):
    licenses_df = document_licenses(spark, data_dir("sf0.1"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(licenses_df))
    rows_by_id = by_id(licenses_df)
    for doc in read_shared_rows("documents", "sf0.1"):
        expected_licenses = dict.fromkeys(
            ONE_LINE_NOTICES[line]
            for line in doc["text"].split("\n")
            if line in ONE_LINE_NOTICES
        )
        assert rows_by_id[doc["doc_id"]].licenses == ",".join(expected_licenses)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(
        spark,
        ["licenses", "category", "sentences", "sentence", "plain", "rule", "name"],
    )
    rows = find_licenses(docs, keep=docs.columns).collect()
    assert [(row.licenses, row.category, row.rule) for row in rows] == [
        ([], "none", "unrelated")
    ] * docs.count()
    assert find_licenses(docs.limit(0)).collect() == []
