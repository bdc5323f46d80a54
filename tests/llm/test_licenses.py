import random
import time

from motionml.llm import licenses


def test_licenses_in_texts(spark):
    mit = [licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-keep"]]
    wrapped = " ".join(mit).replace(" of ", " of\n   ")
    cases = [
        (None, []), ("", []), ("No rights here.", []), ("Released under the MIT License.", ["MIT"]),
        ("Some prose without a stop\nLicensed under the Apache License, Version 2.0.\nMore. All Rights Reserved",
         ["Apache-2.0", "all rights reserved"]),
        (wrapped, ["MIT"]), (" ".join(mit[::-1]), []), (mit[0], []),
        ("a story about a license. this work is licensed under the gnu general public license, version 3!", ["GPL-3.0"]),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(cases)],
                                 "doc_id long, text string, license string")
    found = licenses.find_licenses(docs).collect()
    assert [sorted(r.license for r in found if r.doc_id == i) for i in range(len(cases))] == [c[1] for c in cases]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_wrapped_lines_and_more_licenses(spark):
    free = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU"
    by = "as published by\nthe Free Software Foundation; either version"
    later = "of the\nLicense, or (at your option) any later version."
    cases = [
        ("Released under the MIT\nLicense.", "MIT"),
        ("A line without a stop\nReleased under the MIT\n  License\nAnother line", "MIT"),
        ("This work is licensed under the GNU\nGeneral Public License, version 3.", "GPL-3.0"),
        (f"{free}\nGeneral Public License {by} 2 {later}", "GPL-2.0"),
        (f"{free}\nGeneral Public License {by} 3 {later}", "GPL-3.0"),
        (f"{free} Lesser\nGeneral Public License {by} 2.1 {later}", "LGPL-2.1"),
        (f"{free} Affero\nGeneral Public License {by} 3 {later}", "AGPL-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("Released under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("Released under AGPL-3.0.", "AGPL-3.0"), ("Released under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
        ("Licensed under the Mozilla Public License 2.0", "MPL-2.0"), ("Licensed under the ISC License.", "ISC"),
        (licenses.SENTENCES["isc-grant"], "ISC"), ("It is not licensed under the MIT License.", None),
        ("Licensed under the MIT License of old.", None), ("Licensed under the GPL v2 and GPL v3.", None),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(cases))] == [[n] if n else [] for _, n in cases]


def test_titles_and_tags(spark):
    cases = [
        ("MIT License\n\nCopyright (c) 2020 A Person", "MIT"), ("// SPDX-License-Identifier: MIT\n\npackage main", "MIT"),
        ("# a script\n# SPDX-License-Identifier: GPL-2.0-or-later\nimport x", "GPL-2.0"), ("SPDX-License-Identifier:", None),
        ("                Apache License\n          Version 2.0, January 2004\n   http://", "Apache-2.0"),
        ("Mozilla Public License Version 2.0\n==================\n\n1. Definitions", "MPL-2.0"),
        ("Mozilla Public License Version 2.0\n\nDefinitions", "MPL-2.0"), ("A licence from MIT. MIT. Yes.", None),
        ("Creative Commons Attribution 4.0 International Public License\nBy exercising", "CC-BY-4.0"),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(cases))] == [[n] if n else [] for _, n in cases]


def test_sentences_in_any_order_and_shape(spark):
    # Texts are made of known sentences and others, so the licences follow from the sentences drawn.
    rng, rows, want = random.Random(7), [], set()
    parts = sorted({s for rules in licenses.LICENSES.values() for rule in rules for s in rule})
    for i in range(300):
        drawn = [rng.choice([*rng.choice(list(licenses.LICENSES.values()))[-1], rng.choice(parts)]) for _ in range(6)]
        text = ""
        for name in drawn:
            sentence = licenses.SENTENCES[name].rstrip(".:;")
            sentence = rng.choice([str, str.upper, str.lower])(sentence).replace(" ", rng.choice([" ", "  ", "\t"]))
            text += rng.choice(["", "Something else. ", "a b c! "]) + sentence + rng.choice([". ", ";\n", "!\n\n", ": "])
        rows.append((i, text))
        line = f" {' '.join(drawn)} "
        want |= {(i, name) for name, rules in licenses.LICENSES.items() for r in rules if f" {' '.join(r)} " in line}
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == want and len(want) > 300


def test_long_runs_of_line_breaks(spark):
    texts = ["license" + "\n" * 1_000_000 + "x", "license" + " \n" * 500_000, "license. " * 100_000 + "All rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    assert [r.doc_id for r in licenses.find_licenses(docs).collect()] == [2]
    assert time.monotonic() - start < 60


def test_every_known_sentence_has_a_cue(spark):
    texts = spark.createDataFrame([(s,) for s in licenses.SENTENCES.values()], "text string")
    parts = {s for rules in licenses.LICENSES.values() for rule in rules for s in rule}
    assert parts <= set(licenses.SENTENCES)
    whole = [" ".join(licenses.SENTENCES[s] for s in rule) for rules in licenses.LICENSES.values() for rule in rules]
    texts = spark.createDataFrame([(t,) for t in whole], "text string")
    assert texts.filter(~texts.text.rlike(licenses.CUES)).count() == 0


def test_notices_in_a_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    notices = {"Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
               "All rights reserved.": "all rights reserved"}
    want = {(d.doc_id, name) for d in docs for line, name in notices.items() if line in d.text.split("\n")}
    assert want and want <= {(r.doc_id, r.license) for r in licenses.licensed_documents(spark, folder).collect()}
