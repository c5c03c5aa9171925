"""The licence scan. The notices are made up for the tests, and most are worded unlike any training sentence."""

import pytest

from dimwright.llm import queries
from dimwright.llm.license_templates import LicenseFamily
from dimwright.llm.licenses import BLANK_LINE, LicenseClassifier, scan_licenses
from tests.helpers import parquet, get_executed_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "We offer these tools under the APACHE LICENSE, see the notice file.": "Apache",
    "Released under the MIT License.": "MIT",
    "The parser comes with an MIT license and no warranty.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "You may copy it as the GNU General Public License allows.": "GPL",
    "Linking is allowed by the GNU Lesser General Public License.": "LGPL",
    "Our server falls under the GNU Affero General Public License.": "AGPL",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "Photograph shared as CC BY-SA 3.0 by its author": "CC-BY-SA",
    "Figures: CC BY 4.0": "CC-BY",
    "All rights reserved.": "proprietary",
    "(c) 2019 Example Press. All rights reserved.": "proprietary",
    "My uncle lost his license after he left MIT.": "unknown",
    "The general was released under guard, and the public cheered.": "unknown",
    "Licensed under the Teapot Community Agreement.": "unknown",
    "All tables are reserved tonight.": "unknown",
}

# Standard license texts with their usual line wrapping. The copyright holders are fictitious.
BSD = """Copyright (c) 2019 Example Makers.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
MIT = """Copyright (c) 2019 Example Makers

Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to
the following conditions:

The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.
"""
SHORT_BSD = """// Copyright 2019 Example Makers. All rights reserved.
// Use of this source code is governed by a BSD-style
// license that can be found in the LICENSE file.
"""


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60) for seed in range(300)),
        *["Released under the MIT License."] * 100,
    ]
    return LicenseClassifier.fit(create_documents_df(spark, enumerate(texts)))


def test_detects_embedded_notices_without_false_positives(spark, classifier):
    texts = [
        f"{generate_text(seed, 90)}\n{notice}\n{generate_text(-seed, 20)}"
        for seed, notice in enumerate(NOTICES, 1000)
    ]
    result = scan_licenses(create_documents_df(spark, enumerate(texts)), classifier)
    rows = sorted(result.collect())
    assert dict(zip(NOTICES, (row.license for row in rows), strict=True)) == NOTICES
    assert {notice.paragraph for row in rows for notice in row.notices} == {2}
    assert all(0.5 <= notice.probability <= 1 for row in rows for notice in row.notices)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Exchange", "Python", "UDF")
    )


def test_detects_line_wrapped_licenses_with_production_settings(spark, tmp_path):
    expected = {
        BSD: ("BSD", ["BSD"]),
        MIT: ("MIT", ["MIT"]),
        SHORT_BSD: ("BSD", ["BSD"]),
        BSD.replace("\n", "\r\n"): ("BSD", ["BSD"]),
        BSD.replace("\n\n", "\n"): ("BSD", ["BSD"]),
        f"{MIT}\n{BSD}".replace("\n", "\n * "): ("MIT", ["BSD", "MIT"]),
        f"{generate_text(1, 90)}\n\n{BSD}\nFigures: CC BY 4.0": (
            "BSD",
            ["BSD", "CC-BY"],
        ),
        f"All rights reserved.\n\n{generate_text(2, 90)}\n\n{MIT}": (
            "proprietary",
            ["MIT", "proprietary"],
        ),
        f"Proprietary and confidential. All rights reserved.\n\n{MIT}": (
            "proprietary",
            ["MIT", "proprietary"],
        ),
        **{generate_text(seed, 200): ("unknown", []) for seed in range(100)},
    }
    parquet(tmp_path / "documents.parquet", enumerate(expected), DOCUMENT_SCHEMA)
    rows = sorted(queries.detect_document_licenses(spark, str(tmp_path)).collect())
    assert [(row.license, row.families) for row in rows] == list(expected.values())
    assert [
        (notice.paragraph, notice.span)
        for notice in rows[0].notices
        if notice.confirmed
    ] == [(3, 8)]


def test_handles_edge_cases_and_multiple_notices(spark, classifier):
    multi_license_text = f"All rights reserved.\n{generate_text(0, 50_000)}\nReleased under the MIT License."
    rows = scan_licenses(
        create_documents_df(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                (None, multi_license_text),
                (None, multi_license_text),
            ],
        ),
        classifier,
    ).collect()
    assert [row[1:3] for row in rows if row.doc_id is None] == [
        ("proprietary", ["MIT", "proprietary"])
    ] * 2
    assert [row[1:] for row in rows if row.doc_id is not None] == [
        ("unknown", [], [])
    ] * len(EDGE_CASE_TEXTS)


def test_ignores_predictions_without_template_match(spark, classifier):
    docs = create_documents_df(
        spark,
        [
            (1, "GNU Affero"),
            (2, "See the GNU Affero General\nPublic License.\n\nThe end."),
        ],
    )
    unconfirmed, wrapped = sorted(
        scan_licenses(docs, classifier, paragraph_break=BLANK_LINE).collect()
    )
    assert (
        unconfirmed.license,
        unconfirmed.notices[0].family,
        unconfirmed.notices[0].confirmed,
    ) == ("unknown", "AGPL", False)
    assert wrapped.license == "AGPL"


def test_fits_custom_license_families_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    model = LicenseClassifier.fit(
        empty_df, [LicenseFamily("teapot", ("Teapot Community Agreement",))]
    )
    assert scan_licenses(empty_df, model).isEmpty()
    assert (
        scan_licenses(
            create_documents_df(spark, [(1, "A Teapot Community Agreement")]), model
        )
        .first()
        .license
        == "teapot"
    )
