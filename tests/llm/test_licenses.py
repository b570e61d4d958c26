"""Test license detection on hand-written notices. All copyright holders are fictional."""

import re

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_sample_rows,
)
from tests.support import get_physical_plan
from walletlake.llm.jobs import license_report
from walletlake.llm.license_rules import RULES, SENTENCES
from walletlake.llm.licenses import scan_licenses

BSD = """/*
 * Copyright (c) 2020 Jo Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
 * IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.
 */"""
NO_ENDORSEMENT = """* 3. Neither the name of the holder nor those of its contributors may be used to endorse or promote
 * products derived from this software without specific prior written permission."""

NOTICES = {
    BSD.format(NO_ENDORSEMENT): ["BSD-3-Clause"],
    BSD.format("*"): ["BSD-2-Clause"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to deal in it:\n\n"
    "The above copyright notice and this permission notice shall be included in all\ncopies of it.": [
        "MIT"
    ],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted."
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.': [
        "ISC"
    ],
    "# You can redistribute it and/or modify it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation; either version 2 of the License, or (at your option) any later version.\n"
    "# It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.\n"
    "# See the GNU General Public License for details.": ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Released under the GNU General Public Licence.": ["GPL"],
    "License: GPLv3+": ["GPL-3.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
    "Available under the GNU Affero General Public License v3 or later.": [
        "AGPL-3.0-or-later"
    ],
    "Licensed under AGPLv3. Parts are licensed under the LGPL 2.1.": [
        "AGPL-3.0",
        "LGPL-2.1",
    ],
    "Distributed under the GNU Lesser General Public License version 3.": ["LGPL-3.0"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Text is available under the GNU Free Documentation License.": ["GFDL"],
    'Licensed under the Apache License, Version 2.0 (the "License").': ["Apache-2.0"],
    "Some words\nReleased under the MIT License.\nMore words": ["MIT"],
    "Licensed under the ISC license. Also licensed under the new BSD license.": [
        "BSD-3-Clause",
        "ISC",
    ],
    "SPDX-License-Identifier: BSD-2-Clause": ["BSD-2-Clause"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": [
        "CC-BY-NC-SA"
    ],
    "Available under CC BY-NC-ND. Images are available under CC-BY-ND 3.0.": [
        "CC-BY-NC-ND",
        "CC-BY-ND",
    ],
    "Licensed under CC BY 4.0. Maps are licensed under CC BY-SA 4.0.": [
        "CC-BY-SA",
        "CC-BY",
    ],
    "Published under CC0. It is released into the public domain.": [
        "CC0",
        "Public-Domain",
    ],
    "© 2019 Beispiel GmbH. Alle Rechte vorbehalten.": ["All-Rights-Reserved"],
    "Name: example\nAuthor: Jo Example\nLicense: MIT": ["MIT"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0", "MIT"],
    '[package]\nlicense = "Unlicense OR MIT OR Apache-2.0"': [
        "Apache-2.0",
        "MIT",
        "Unlicense",
    ],
    "Dual licensed under the MIT and GPL licenses.": ["GPL", "MIT"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": [
        "Apache-2.0",
        "MIT",
    ],
    "Released under the MIT License, not the Apache License or the GPL.": ["MIT"],
    "License: LGPL-2.1+\nLicense: LGPL-3.0-or-later": [
        "LGPL-3.0-or-later",
        "LGPL-2.1-or-later",
    ],
    "This program is made available under the terms of the Eclipse Public License 2.0.": [
        "EPL-2.0"
    ],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "The MIT License (MIT)\n\nCopyright (c) 2020 Jo Example": ["MIT"],
    "Apache License\nVersion 2.0, January 2004": ["Apache-2.0"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nPreamble": ["GPL-3.0"],
    "Mozilla Public License Version 2.0\n\n1. Definitions": ["MPL-2.0"],
    "The foundation licenses this file to You under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
    "Licensed under the Apache License. The icons are MIT licensed.": ["Apache", "MIT"],
    "Use of this source code is governed by a BSD-style license.": ["BSD"],
    "Licensed under the LGPL. The server is licensed under the AGPL.": ["AGPL", "LGPL"],
    "Available under the GNU Library General Public License, version 2 or later.": [
        "LGPL-2.0-or-later"
    ],
    "License: LGPL-2.0-only\nLicense: Zlib": ["LGPL-2.0", "Zlib"],
    "Photo: Jo Example, CC BY-SA 4.0": ["CC-BY-SA"],
    "Terms: https://creativecommons.org/licenses/by-nc/4.0/": ["CC-BY-NC"],
    "Terms: https://creativecommons.org/publicdomain/zero/1.0/": ["CC0"],
    "This isn't licensed under the MIT License. It may not be distributed under the GPL.": [],
    "This file is not subject to the GPL. It was never released into the public domain.": [],
    "The Apache License 2.0 is longer than most.": [],
    "The report was distributed under an agreement between Harvard and MIT.": [],
    "This is not licensed under the MIT License.": [],
    "The MIT License is shorter than the GPL.": [],
    "She renewed her driving licence at MIT.": [],
}


def test_detects_license_notices_and_ignores_incidental_mentions(spark):
    results = sorted(
        scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    )
    assert {text: row.licenses for text, row in zip(NOTICES, results)} == NOTICES
    assert {sentence_id for row in results for sentence_id in row.sentence_ids} == {
        *SENTENCES,
        "Unknown",
    }
    assert {license_id for row in results for license_id in row.licenses} == {
        rule.license for rule in RULES
    }


def test_respects_sentence_order_and_selects_most_restrictive_license(spark):
    texts = [
        BSD.format("* Users owe the copyright holder a fee."),
        "All rights reserved. Released under the MIT License.",
        "Released under the MIT License. Photos: all rights reserved.",
        f"Released under the MIT License. {LONG_TEXT}. Licensed under CC BY-NC 4.0.",
        "Released under the MIT License. Licensed under Apache 2.0. Released under the MIT License.",
    ]
    expected = [
        (0, "All-Rights-Reserved", "proprietary", ["All-Rights-Reserved"]),
        (1, "MIT", "permissive", ["MIT"]),
        (2, "All-Rights-Reserved", "proprietary", ["MIT", "All-Rights-Reserved"]),
        (3, "CC-BY-NC", "non-commercial", ["CC-BY-NC", "MIT"]),
        (4, "Apache-2.0", "permissive", ["Apache-2.0", "MIT"]),
    ]
    assert to_multiset(
        scan_licenses(documents(spark, list(enumerate(texts)))).drop("sentence_ids")
    ) == to_multiset(expected)


def test_edge_case_rows_have_no_license(spark):
    expected = [
        *((doc_id, None, "none", [], []) for doc_id, _ in EDGE_CASE_ROWS),
        (1, None, "unknown", [], ["Unknown"]),
    ]
    assert to_multiset(
        scan_licenses(documents(spark, [*EDGE_CASE_ROWS, (1, "Ask us for a licence.")]))
    ) == to_multiset(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scans_sample_data_without_shuffle_or_python_udfs(spark, sample_dir):
    expected_ids = {
        doc_id
        for doc_id, text in read_sample_rows(sample_dir)
        if re.search("Licen|rights reserved", text)
    }
    assert {
        row.doc_id for row in license_report(spark, sample_dir).collect() if row.license
    } == expected_ids
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
