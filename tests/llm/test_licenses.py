"""Tests that licence notices are detected by sentence content and order."""

import random

from skirmish.llm.licenses import scan_licenses
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    prose,
    with_conflicting_columns,
)

# The notices below are test data adapted from public licence texts. They do not apply to this repository.
BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software without written permission.",
]
LICENSE_NOTICE_CASES = {
    "/* Copyright (c) 2020 Nobody. All rights reserved.\n * "
    + "\n * ".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "\n".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "\n".join(reversed(BSD_CLAUSES)): ([], "unknown"),
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n#\n"
    "# The above copyright notice and this permission notice shall be included in all copies.": (
        ["MIT"],
        "permissive",
    ),
    "You can redistribute it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation; either version 2 of the License, "
    "or (at your option) any later version.": (["GPL-2.0-or-later"], "copyleft"),
    "Distributed under the GNU Lesser General Public Licence v2.1.": (
        ["LGPL-2.1"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main() {}": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": (["MIT"], "permissive"),
    "Copyright 2021 Nobody. All rights reserved. All rights reserved.": (
        ["Proprietary"],
        "proprietary",
    ),
    "This is not released under the MIT License.": ([], "unknown"),
    "A driving licence is required.": ([], "unknown"),
    "\n".join(
        [
            *BSD_CLAUSES[:3],
            "All advertising materials mentioning features or use of this software must display it.",
        ]
    )
    + f"\n{BSD_CLAUSES[3]}": (["BSD-4-Clause"], "permissive"),
    '{\n  "license": "Zlib",\n}': (["Zlib"], "permissive"),
    "License: MIT AND EUPL-1.2": (["EUPL-1.2", "MIT"], "copyleft"),
    "/** @license BUSL-1.1 */": (["BUSL-1.1"], "restricted"),
    "Licensed under the MIT License or the Apache License, Version 2.0.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This font is licensed under the SIL Open Font License, Version 1.1.": (
        ["OFL-1.1"],
        "copyleft",
    ),
    "Unauthorized copying of this file, by any means, is strictly prohibited.": (
        ["Proprietary"],
        "proprietary",
    ),
    "Previously released under the GPL, but now under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "\nPYTHON SOFTWARE FOUNDATION LICENSE VERSION 2\n\nThat doesn't mean that it comes under the GPL. It may be "
    "combined with other software that is released under the GPL.": (
        ["PSF-2.0"],
        "permissive",
    ),
    "\nMOZILLA PUBLIC LICENSE\nVersion 1.1\n\nAll Rights Reserved.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "\nThe Mozilla Public License 2.0 is shorter than its forerunner.": ([], "unknown"),
    "GNU Free Documentation License\nVersion 1.3, 3 November 2008\n\nA wiki may move to CC-BY-SA. Write: under the "
    "terms of the GNU Free Documentation License, Version 1.3 or any later version.": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou may convey a copy under the GNU GPL. A proxy "
    "can decide whether future versions of the GNU Lesser General Public License shall apply.\n\n"
    "The rest is licensed under the ISC license.": (["ISC", "LGPL-3.0"], "copyleft"),
}


def test_detects_license_notices_anywhere_in_text(spark):
    rng = random.Random(0)
    texts = [
        f"{prose(rng, 50)}\n{notice}\n{prose(rng, 20)}"
        for notice in LICENSE_NOTICE_CASES
    ]
    texts += [f"{prose(rng, 200_000)} Licensed under CC BY 3.0.", *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        scan_licenses(
            with_conflicting_columns(
                corpus(spark, texts), "licenses", "license_sentences"
            )
        )
    )
    expected = [
        *LICENSE_NOTICE_CASES.values(),
        (["CC-BY-3.0"], "permissive"),
        *[([], "none")] * len(EDGE_CASE_TEXTS),
    ]
    assert [
        (rows[doc_id].licenses, rows[doc_id].license_category)
        for doc_id in range(len(texts))
    ] == expected


def test_handles_empty_corpus(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
