import pytest

from tests.llm.made_up import (
    make_corpus,
    make_edge_case_corpus,
    edge_case_rows,
    random_text,
)
from tests.support import physical_plan, collect_sorted_rows
from trackcast.llm.license_rules import SENTENCES
from trackcast.llm.licenses import scan_licenses
from trackcast.llm.queries import document_licenses, read_corpus_table

# The copyright holders and works in these notices are fictional.
BSD = """/* Copyright (c) 2001 Vrellow Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. The name of the holder may not be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
GPL = """You may use it under the terms of the GNU General Public License as published by the Free
Software Foundation; either version 2 of the License, or (at your option) any later version."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "

NOTICES = {
    BSD: ["BSD-2-Clause"],
    BSD + NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_NOTICE + MIT_GRANT: ["Unknown"],
    MIT_GRANT + "Except on Sundays. " + MIT_NOTICE: ["Unknown"],
    "# LICENCED UNDER THE\n# APACHE LICENCE, V2.0": ["Apache-2.0"],
    GPL: ["GPL-2.0-or-later"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1-or-later"],
    "License: GPLv3": ["GPL-3.0"],
    "Code under the MIT license, text under CC BY-NC-SA 4.0.": ["MIT", "CC-BY-NC-SA"],
    "Licensed under the Vrellow Community Terms.": ["Unknown"],
    "This work is not licensed under the MIT License.": [],
    "She lost her driving license under the bridge. He studied under MIT professors.": [],
    random_text(1, 50_000) + "\nAll rights reserved.": ["All-Rights-Reserved"],
    "Released under Apache 2.0.": ["Apache-2.0"],
    "Distributed under MPL 2.0.": ["MPL-2.0"],
    "Available under BSD 3-Clause.": ["BSD-3-Clause"],
    "Released under MIT by Vrellow Ltd.": ["MIT"],
    "The code is under MIT\n\nHave fun.": ["MIT"],
    "# Text under CC\n# BY. Non-commercial use only.": ["CC-BY-NC"],
    "License: GPLv2. Or any later version.": ["GPL-2.0-or-later"],
    "It is not released under Apache 2.0.": [],
    "The site runs under Apache at ten degrees under zero.": [],
}

# The shortest strings that match each sentence rule.
MINIMAL_MATCHES = {
    "DENIAL": ["not under MIT"],
    "APACHE_2": [
        "under Apache 2",
        "subject to Apache Software v2",
        "governed by the Apache-2.0",
    ],
    "MIT_NAME": ["under MIT", "under Expat"],
    "MIT_GRANT": [
        "permission is hereby granted free of charge to any person obtaining"
    ],
    "MIT_NOTICE": ["the above copyright notice and this permission notice shall be"],
    "ISC_NAME": ["under ISC"],
    "ISC_GRANT": ["permission to use copy modify and distribute this software for"],
    "AS_IS": ['software is provided "as is"', "software is provided by us as is"],
    "BSD_2_NAME": ["under BSD 2-Clause", "under 2-clause BSD", "under simplified BSD"],
    "BSD_3_NAME": ["under BSD 3-Clause", "under 3-clause BSD", "under new BSD"],
    "BSD_GRANT": ["redistribution and use in source and binary forms"],
    "BSD_SOURCE": ["redistributions of source code must retain"],
    "BSD_BINARY": ["redistributions in binary form must reproduce"],
    "BSD_ENDORSE": [
        "be used to endorse or promote products derived from this software"
    ],
    "MPL_2": ["under MPL 2"],
    "EPL_2": ["under EPL 2", "under EPL-2.0"],
    "AGPL_3": ["under AGPL3"],
    "LGPL_2_1": ["under LGPL2.1"],
    "LGPL_3": ["under LGPL3"],
    "GPL_2": ["under GPL2"],
    "GPL_3": ["under GPL3"],
    "GPL": ["under GPL"],
    "OR_LATER": ["or later"],
    "CC_BY": ["under CC BY", "under CC_BY"],
    "NON_COMMERCIAL": ["NC", "noncommercial"],
    "NO_DERIVATIVES": ["ND", "NoDerivs"],
    "SHARE_ALIKE": ["SA", "ShareAlike"],
    "CC_ZERO": ["under CC0", "released under Zero"],
    "UNLICENSE": ["under Unlicense", "free and unencumbered software released into"],
    "PUBLIC_DOMAIN": ["is in the public domain"],
    "RESERVED": ["all rights reserved"],
    "OTHER_TERMS": ["licensed under"],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(make_corpus(spark, list(NOTICES))).collect()
    }


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_identifies_licenses_from_notices(scanned, notice):
    assert scanned[notice].licenses == NOTICES[notice]


def test_each_sentence_rule_matches_minimal_text(spark):
    assert set(MINIMAL_MATCHES) == {rule.identifier for rule in SENTENCES}
    expected = {
        f"{text}.": [[name]]
        for name, texts in MINIMAL_MATCHES.items()
        for text in texts
    }
    rows = scan_licenses(make_corpus(spark, list(expected))).collect()
    actual = {
        row.text: [match.identifiers for match in row.license_sentences] for row in rows
    }
    assert actual == expected


def test_reports_strictest_category_and_matched_sentences(scanned):
    row = scanned["Code under the MIT license, text under CC BY-NC-SA 4.0."]
    assert row.license_category == "non_commercial"
    ((sentence, identifiers),) = row.license_sentences
    assert sentence == row.text
    assert identifiers == ["MIT_NAME", "CC_BY", "NON_COMMERCIAL", "SHARE_ALIKE"]


def test_scan_matches_substring_search_without_python_udfs_or_shuffles(
    spark, medium_data
):
    phrases = {
        "Apache License": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    licenses_df = document_licenses(spark, medium_data)
    assert "Python" not in physical_plan(
        licenses_df
    ) and "Exchange" not in physical_plan(licenses_df)
    assert collect_sorted_rows(licenses_df, "doc_id", "licenses") == [
        (doc_id, [name for phrase, name in phrases.items() if phrase in text])
        for doc_id, text in collect_sorted_rows(
            read_corpus_table(spark, medium_data), "doc_id", "text"
        )
    ]


def test_edge_case_rows_have_no_license(spark):
    licenses_df = scan_licenses(
        make_edge_case_corpus(spark, "licenses", "license_sentences", "sentence")
    )
    assert collect_sorted_rows(licenses_df, "licenses", "license_category") == [
        ([], None)
    ] * len(edge_case_rows())
    assert scan_licenses(make_corpus(spark, [])).count() == 0
