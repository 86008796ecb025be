"""Licences named by their identifier, whatever other files the table holds."""

from lustra.llm.licenses import scan_licenses


def test_identifiers_and_usual_statements(spark):
    # Made-up source files for the test.
    texts = {
        "MIT": ["# SPDX-License-Identifier: MIT\nimport os", "/* Distributed under the terms of the MIT license. */", "MIT License\n\nCopyright (c) someone"],
        "GPL-3.0": ["// SPDX-License-Identifier: GPL-3.0-or-later"], "LGPL-2.1": ["-- SPDX-License-Identifier: LGPL-2.1-or-later"],
        None: ["# see the license plate format in docs", None, ""],
    }
    rows = [(i, f"r{i}/a.py", t, name) for i, (name, t) in enumerate((n, t) for n, many in texts.items() for t in many)]
    more = [(100 + i, f"more{i}/a.py", "# Released under the MIT License.\nmit license x = 1") for i in range(300)]
    for extra in ([], more):
        files = spark.createDataFrame([r[:3] for r in rows] + extra, "doc_id long, path string, text string")
        assert {r.doc_id: r.license for r in scan_licenses(files).where("doc_id < 100").collect()} == {r[0]: r[3] for r in rows}
