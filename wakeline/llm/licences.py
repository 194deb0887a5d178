"""Licence notices in text, recognised sentence by sentence.

Known licence sentences are searched for where a sentence or a line begins, and
must end where one ends. What is left of a document is a short sequence of sentence names,
and a licence is found where its rule, an ordered list of names, occurs in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _notices(ids: list[str], titles: list[str]) -> list[str]:
    """The short sentences that name a licence, by its identifiers and its titles."""
    openings = ["", *[f"{this} {work} is " for this in ("this", "the") for work in ("work", "project", "software", "program", "library", "code", "package", "repository")]]
    return ([f"{label} {x}" for label in ("license", "spdx license identifier") for x in ids]
            + [f"{opening}{verb} under {title}" for opening in openings for verb in ("licensed", "released") for title in titles])


def _gnu(short: str, name: str, version: str) -> list[str]:
    """Notices of a GNU licence, with or without a later version allowed."""
    versions = [version] if "." in version else [version, f"{version}.0"]
    return _notices([f"{short} {versions[-1]}{end}" for end in ("", " only", " or later")] + [f"{short}v{v}" for v in versions],
                    [f"the gnu {name} {mark}{v}{end}" for mark in ("version ", "v") for v in versions for end in ("", " or later", " or any later version")])


def _gnu_grant(name: str, version: str) -> list[str]:
    """The first sentence of the header that source files under a GNU licence carry."""
    start = "this {} is free software you can redistribute it and or modify it under the terms of the gnu " + name
    ends = [f" as published by the free software foundation either version {version} of the license or at your option any later version",
            f" version {version} as published by the free software foundation"]
    return [start.format(work) + end for work in ("program", "library", "software", "file") for end in ends]


GPL, LGPL, AGPL = "general public license", "lesser general public license", "affero general public license"

#: Known sentences by name, normalised: lower case, runs of other characters than a-z, 0-9 and the dot made one space.
#: Marks inside a sentence, as in "free software: you can", are such characters too.
SENTENCES = {
    "rights": ["all rights reserved"],
    "mit-notice": _notices(["mit"], ["the mit license", "mit license", "mit", "the terms of the mit license"]),
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction including without limitation "
                  "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                  "permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-keep": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the "
              "warranties of merchantability fitness for a particular purpose and noninfringement"],
    "apache-notice": _notices(["apache 2.0", "apache license 2.0"], [f"{the}{name}" for the in ("the ", "", "the terms of the ") for name in (
        "apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache 2.0", "apache license version 2.0 the license")]),
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at http www.apache.org licenses license 2.0"],
    "gpl3-notice": _gnu("gpl", GPL, "3"),
    "gpl-free": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
                 "license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl-hope": ["this program is distributed in the hope that it will be useful but without any warranty without even the implied "
                 "warranty of merchantability or fitness for a particular purpose"],
    "gpl2-notice": _gnu("gpl", GPL, "2"), "gpl2-free": _gnu_grant(GPL, "2"),
    "lgpl2.1-notice": _gnu("lgpl", LGPL, "2.1"), "lgpl2.1-free": _gnu_grant(LGPL, "2.1"),
    "lgpl3-notice": _gnu("lgpl", LGPL, "3"), "lgpl3-free": _gnu_grant(LGPL, "3"),
    "agpl3-notice": _gnu("agpl", AGPL, "3"), "agpl3-free": _gnu_grant(AGPL, "3"),
    "mpl2-notice": _notices(["mpl 2.0"], ["the mozilla public license version 2.0", "the mozilla public license 2.0", "the mpl 2.0"])
    + ["this source code form is subject to the terms of the mozilla public license v 2.0"],
    "isc-notice": _notices(["isc"], ["the isc license"]),
    "isc-grant": [f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted "
                  "provided that the above copyright notice and this permission notice appear in all copies" for x in ("", "or ")],
    "cc0-notice": _notices(["cc0 1.0"], ["cc0 1.0", "cc0 1.0 universal", "the cc0 1.0 universal license"]),
    "cc0-waiver": ["to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this "
                   "software to the public domain worldwide",
                   "to the extent possible under law the person who associated cc0 with this work has waived all copyright and related or "
                   "neighboring rights to this work"],
    "unlicense-notice": _notices(["unlicense", "the unlicense"], ["the unlicense"]),
    "unlicense-free": ["this is free and unencumbered software released into the public domain"],
    "bsd3-notice": _notices(["bsd 3 clause"], ["the bsd 3 clause license", "the 3 clause bsd license", "bsd 3 clause"]),
    "bsd2-notice": _notices(["bsd 2 clause"], ["the bsd 2 clause license", "the 2 clause bsd license", "bsd 2 clause"]),
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the "
                  "following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
                   "disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-names": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                  "derived from this software without specific prior written permission"],
    "cc-by-nc-notice": ["licensed under cc by nc 4.0", "spdx license identifier cc by nc 4.0", "license cc by nc 4.0", "this work is licensed under cc by nc 4.0",
                        "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc-by-notice": ["licensed under cc by 4.0", "spdx license identifier cc by 4.0", "license cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-notice": ["licensed under cc by sa 4.0", "spdx license identifier cc by sa 4.0", "license cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
}

#: Licence by rule: the sentences that state it, in their order.
RULES = [
    ("MIT", ["mit-grant", "mit-keep", "as-is"]), ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("GPL-3.0", ["gpl3-notice"]), ("GPL-3.0", ["gpl-free", "gpl-hope"]),
    ("GPL-2.0", ["gpl2-notice"]), ("GPL-2.0", ["gpl2-free"]),
    ("LGPL-2.1", ["lgpl2.1-notice"]), ("LGPL-2.1", ["lgpl2.1-free"]), ("LGPL-3.0", ["lgpl3-notice"]), ("LGPL-3.0", ["lgpl3-free"]),
    ("AGPL-3.0", ["agpl3-notice"]), ("AGPL-3.0", ["agpl3-free"]), ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-notice"]), ("ISC", ["isc-grant"]), ("CC0-1.0", ["cc0-notice"]), ("CC0-1.0", ["cc0-waiver"]),
    ("Unlicense", ["unlicense-notice"]), ("Unlicense", ["unlicense-free"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-notice"]), ("BSD-2-Clause", ["bsd2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("All rights reserved", ["rights"]),
]


#: What may follow the name of a licence in its sentence: where to find its text.
FILE = r"(?:licen[cs]e|copying)(?:[. ](?:md|txt))?"
TAIL = rf"see (?:the )?(?:file )?{FILE}(?: {FILE})?(?: file)?(?: for (?:more )?(?:details|information))?"

#: Words that make one sentence of several spellings: a licence named after another in the same
#: expression gets a sentence of its own, and whoever holds the copyright is "the copyright holder".
SPELLINGS = [
    (r"(?<=\nspdx license identifier[ \n][a-z0-9. ]{1,80}) (?:or|and) (?!later)", "\nspdx license identifier "),
    (r"(?<=\nneither the name of) [a-z0-9.\s]{1,200}? nor the names of (?:its |the )?contributors".replace(" ", r"[ \n]"),
     " the copyright holder nor the names of its contributors"),
]


def known_sentences(text: Column, known: dict[str, str]) -> Column:
    """The names that ``known`` gives the sentences of a text, in order.

    A sentence begins and ends at a stop, colon or semicolon before white space
    or at the end of a line. It may run over several lines and hold such marks
    itself.
    """
    # Each end of a sentence or line becomes one line feed, all else between words one space.
    plain = F.regexp_replace(F.lower(text), r"(?<![.!?;:])[.!?;:]++(?=\s|$)", "\n")
    plain = F.regexp_replace(F.regexp_replace(plain, r"[^a-z0-9.\n]+", " "), r" ?\n[ \n]*+", "\n")
    plain = F.concat(F.lit("\n"), F.trim(plain), F.lit("\n"))
    for pattern, spelling in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    longest_first = sorted(known, key=len, reverse=True)
    pattern = r"(?<=\n)(?:" + "|".join(x.replace(".", r"\.").replace(" ", r"[ \n]") for x in longest_first) + rf")(?=(?:[ \n]{TAIL})?\n)"
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(F.regexp_extract_all(plain, F.lit(pattern), F.lit(0)), lambda x: F.element_at(names, F.translate(x, "\n", " ")))


def find_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that each document states.

    Returns one row per input row: ``doc_id``, ``sentences`` (names of the
    known sentences, in text order) and ``licences`` (each once, by name order;
    empty if none, if the text is null or empty). A rule that is part of a
    longer one is not reported beside it. Other columns are not read.
    """
    known = {text: name for name, texts in SENTENCES.items() for text in texts}
    # Few texts hold a word that every known sentence needs one of.
    likely = F.lower(F.col(text_column)).rlike("licen[sc]e|rights reserved|permi(?:tted|ssion)|copyright|warrant|redistribut|public domain|released under|neither the name of")
    names = F.when(likely, known_sentences(F.col(text_column), known))
    found = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.coalesce(names, F.array().cast("array<string>")).alias("sentences"))
    trail = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))

    def stated(rule: list[str]) -> Column:
        return trail.contains(" " + "  ".join(rule) + " ")

    matches = [F.when(stated(rule) & ~_any([stated(other) for _, other in RULES if len(other) > len(rule) and other[:len(rule)] == rule]),
                      F.lit(licence)) for licence, rule in RULES]
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))))


def _any(conditions: list[Column]) -> Column:
    result = F.lit(False)
    for condition in conditions:
        result = result | condition
    return result
