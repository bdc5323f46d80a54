"""Recognise licences by their sentences.

Each sentence of a text that licences are known to use becomes an identifier; a
licence is found where its identifiers follow each other in the order of its rule.
All steps are DataFrame functions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionml.sources.folder import read_table

#: Sentences of licence notices and texts, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or "
                "substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version.",
    "by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "by-notice": "Licensed under CC BY 4.0.",
    "by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "gpl-library": "This library is free software:",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation;",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                  "as published by the Free Software Foundation;",
    "agpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                  "as published by the Free Software Foundation;",
    "version-2": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3": "either version 3 of the License, or (at your option) any later version.",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 2 of the License, or (at your option) "
                  "any later version.",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version "
                 "2 as published by the Free Software Foundation.",
    "lgpl21-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                    "License as published by the Free Software Foundation, either version 2.1 of the License, or (at "
                    "your option) any later version.",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version.",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
                   "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                   "option) any later version.",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "isc-and-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
                     "fee is hereby granted, provided that the above copyright notice and this permission notice "
                     "appear in all copies.",
    "by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                  "License.",
    "gpl2-notice": "Licensed under the GNU General Public License, version 2.",
    "lgpl21-notice": "Licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl3-notice": "Licensed under the GNU Lesser General Public License, version 3.",
    "agpl3-notice": "Licensed under the GNU Affero General Public License, version 3.",
    "mpl2-notice": "Licensed under the Mozilla Public License, version 2.0.",
    "isc-notice": "Licensed under the ISC License.",
    "bsd-notice": "Licensed under the BSD License.",
    "by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "mit-title": "MIT License",
    "mit-the-title": "The MIT License",
    "isc-title": "ISC License",
    "bsd2-title": "BSD 2-Clause License",
    "bsd3-title": "BSD 3-Clause License",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "by-title": "Creative Commons Attribution 4.0 International Public License",
    "by-sa-title": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "by-nc-title": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    "spdx": "SPDX-License-Identifier:",
    "reserved": "All rights reserved.",
}
#: Short notices are one of these starts and a licence's name.
STARTS = [f"{what}{how} under" for what in ("", "This work is ", "This project is ", "This software is ",
                                            "This program is ", "This code is ")
          for how in ("licensed", "released", "distributed")]
NAMES = {
    "mit-notice": ["the MIT License", "the MIT licence", "MIT"],
    "apache-notice": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License",
                      "Apache-2.0"],
    "bsd-notice": ["the BSD License", "the 2-Clause BSD License", "the 3-Clause BSD License",
                   "the BSD 2-Clause License", "the BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause"],
    "mpl2-notice": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0",
                    "MPL-2.0"],
    "isc-notice": ["the ISC License", "ISC"],
    "by-notice": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "by-nc-notice": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "by-sa-notice": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
} | {
    f"{key}-notice": [f"the GNU {name}, version {version}", f"the GNU {name} version {version}",
                      f"the GNU {name} v{version}", f"the GNU {short} v{version}", f"the {short} v{version}",
                      f"the {short}, version {version}", f"{short}v{version}", f"{short}-{full}",
                      f"{short}-{full}-only", f"{short}-{full}-or-later"]
    for key, name, short, version, full in (
        ("gpl2", "General Public License", "GPL", "2", "2.0"),
        ("gpl3", "General Public License", "GPL", "3", "3.0"),
        ("lgpl21", "Lesser General Public License", "LGPL", "2.1", "2.1"),
        ("lgpl3", "Lesser General Public License", "LGPL", "3", "3.0"),
        ("agpl3", "Affero General Public License", "AGPL", "3", "3.0"))
}
#: Licences by SPDX-like name: sequences of identifiers, any of which shows the licence.
LICENSES = {
    "MIT": [["mit-title"], ["mit-the-title"], ["mit-notice"], ["mit-licensed"], ["mit-grant", "mit-keep"]],
    "Apache-2.0": [["apache-title"], ["apache-notice"], ["apache-header", "apache-comply"]],
    "GPL-2.0": [["gpl2-notice"], ["gpl2-title"], ["gpl2-terms"], ["gpl2-only"], ["gpl-terms", "version-2"]],
    "GPL-3.0": [["gpl3-notice"], ["gpl3-title"], ["gpl-free", "gpl3-terms"], ["gpl-terms", "version-3"]],
    "LGPL-2.1": [["lgpl21-notice"], ["lgpl21-title"], ["lgpl21-terms"], ["lgpl-terms", "version-2.1"]],
    "LGPL-3.0": [["lgpl3-notice"], ["lgpl3-title"], ["lgpl3-terms"], ["lgpl-terms", "version-3"]],
    "AGPL-3.0": [["agpl3-notice"], ["agpl3-title"], ["agpl3-terms"], ["agpl-terms", "version-3"]],
    "MPL-2.0": [["mpl2-title"], ["mpl2-notice"], ["mpl2-header"]],
    "ISC": [["isc-title"], ["isc-notice"], ["isc-grant"], ["isc-and-grant"]],
    "CC-BY-SA-4.0": [["by-sa-title"], ["by-sa-notice"], ["by-sa-long"]],
    "CC-BY-NC-4.0": [["by-nc-title"], ["by-nc-notice"], ["by-nc-long"]],
    "CC-BY-4.0": [["by-title"], ["by-notice"], ["by-long"]],
    "BSD": [["bsd2-title"], ["bsd3-title"], ["bsd-notice"], ["bsd-grant", "bsd-source"]],
    "all rights reserved": [["reserved"]],
}
#: What source files name after "SPDX-License-Identifier:", by licence.
TAGS = {"MIT": ["MIT"], "Apache-2.0": ["Apache-2.0"], "MPL-2.0": ["MPL-2.0"], "ISC": ["ISC"],
        "BSD": ["BSD-2-Clause", "BSD-3-Clause"], "CC-BY-4.0": ["CC-BY-4.0"], "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
        "CC-BY-NC-4.0": ["CC-BY-NC-4.0"]} | {
    name: [name, f"{name}+", f"{name}-only", f"{name}-or-later"]
    for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")}
#: Every known sentence has one of these, so texts without them need no splitting.
CUES = "(?i)licen[cs]e|permission|copyright|permitted|rights reserved|redistribut|free software|(?:released|distributed)\\s+under|mozilla"
#: Marks in a normal text: a sentence ends here, or may end here.
_END, _LINE = "\x01", "\x02"


def _normal(sentence: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", sentence.lower()))


def _pattern(sentences: list[list[str]]) -> str:
    """A regular expression for any of these lists of words, sharing their first words."""
    rests: dict[str, list[list[str]]] = {}
    for words in sentences:
        if words:
            rests.setdefault(words[0], []).append(words[1:])
    found = []
    for word, rest in rests.items():
        more = f" (?:{_LINE} )?{_pattern(rest)}" if any(rest) else ""
        found.append(word + (f"(?:{more})?" if more and not all(rest) else more))
    return f"(?:{'|'.join(found)})"


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence that a text shows: ``doc_id``, ``license``, ``sentences``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Line breaks
    count as spaces, as licences are often wrapped, and unless a small letter follows also as
    the end of a sentence; case and punctuation make no difference. ``sentences`` lists the identifiers of all known sentences in the
    text, in order. Null and empty texts show none; repeated rows are returned each. The time
    grows with a text's length alone, however long it is and whatever it repeats.
    """
    names = {_normal(f"{start} {name}"): key for key, names in NAMES.items() for name in names for start in STARTS}
    names |= {_normal(text): name for name, text in SENTENCES.items()}
    names |= {_normal(tag): f"tag-{name}" for name, tags in TAGS.items() for tag in tags}
    known = F.create_map(*(F.lit(x) for item in names.items() for x in item))
    text = F.col("text").cast("string")
    # A tag in a source file's comment is a sentence wherever it stands.
    marked = F.regexp_replace(F.translate(text, _END + _LINE, "  "), r"(?i)(SPDX-License-Identifier:)\s*([\w.+-]+)",
                              f" {_END} $1 {_END} $2 {_END} ")
    marked = F.regexp_replace(marked, r"(?<=[.:;!?])\s+", f" {_END} ")
    # A line can end a sentence even without a stop, unless a small letter or the text's end follows.
    # Each run of white space is looked at once, from its start.
    marked = F.regexp_replace(marked, r"(?<!\s)[^\S\n]*+\n\s*+(?=\P{Ll}|https?:)", f" {_LINE} ")
    normal = F.regexp_replace(F.lower(F.concat(F.lit(f"{_END} "), marked, F.lit(f" {_END}"))),
                              f"[^a-z0-9{_END}{_LINE}]+", " ")
    either = f"[{_END}{_LINE}]"
    sentences = F.regexp_extract_all(
        normal, F.lit(f"(?<={either} ){_pattern([s.split() for s in names])}(?= {either})"), F.lit(0))
    sentences = F.transform(sentences, lambda s: F.replace(s, F.lit(f" {_LINE}"), F.lit("")))
    found = (docs.select("doc_id", text.alias("text")).filter(F.col("text").rlike(CUES))
             .select("doc_id", F.filter(F.transform(sentences, lambda s: F.element_at(known, s)),
                                        lambda s: s.isNotNull()).alias("sentences"))
             .filter(F.size("sentences") > 0)
             .withColumn("line", F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))))
    rules = {name: [*found, ["spdx", f"tag-{name}"]] for name, found in LICENSES.items()}
    shown = [F.when(F.greatest(*(F.col("line").contains(f" {' '.join(rule)} ") for rule in ways)), name)
             for name, ways in rules.items()]
    return found.select("doc_id", F.explode(F.array_compact(F.array(*shown))).alias("license"), "sentences")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence shown in any document."""
    return find_licenses(read_table(spark, folder, "documents"))
