"""Recognition of licences by their sentences.

Texts are cut into sentences and normalised; known licence sentences get
identifiers, and the identifiers of a document, in order, are matched
against rules that name a licence by the sentences it consists of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licences and licence notices, by identifier, as they
# read after normalisation.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-keep": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-endorse": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl3-notice-2": "licensed under the gnu general public license version 3",
    "gpl2-notice": "licensed under the gnu general public license version 2",
    "gpl2-later": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 2 of the license or at your option any later version"
    ),
    "gpl3-later": (
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version"
    ),
    "lgpl21-later": (
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
        "the free software foundation either version 2 1 of the license or at your option any later version"
    ),
    "lgpl3-later": (
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version"
    ),
    "agpl3-later": (
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version"
    ),
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-copyright": (
        "subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide "
        "non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of "
        "publicly display publicly perform sublicense and distribute the work and such derivative works in source or "
        "object form"
    ),
    "epl2-notice": (
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 "
        "which is available at https www eclipse org legal epl 2 0"
    ),
    "boost-notice": "distributed under the boost software license version 1 0",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc0-notice": "licensed under cc0 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# Licences (SPDX names) by the sentences they consist of, in order. Of rules
# that hold together, one whose sentences are part of a longer one's gives way.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-comply", "apache-copy"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-only", ["gpl3-notice-2"]),
    ("GPL-2.0-only", ["gpl2-notice"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("LGPL-2.1-or-later", ["lgpl21-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-only", ["agpl3-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-copyright"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("BSL-1.0", ["boost-notice"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("Unlicense", ["unlicense"]),
]

# Every known sentence holds one of these, in any letter case.
MARKS = "(?i)licen|permi|redistribut|copyright|unencumbered"
# A sentence ends at a mark followed by white space, or at a line that ends a
# paragraph or stands by itself; list numbers before a sentence are dropped.
# "v. 2.0", "Free Software Foundation; either version 2" and "Example Inc. nor" go on.
SENTENCE_END = r"(?<=[.:;!?])(?<!(?i:\bv\.|\b(?:inc|ltd|corp|co)\.|software foundation;))\s+|\n\s*\n"
# The holder is named in this sentence, and not always as "the copyright holder".
HOLDER = "^neither the name of .{1,300}? nor the names of (its|the) contributors may "


def normalise(sentence: Column) -> Column:
    """Lower-case letters and digits, other runs as one space, without a list number in front."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    plain = F.regexp_replace(plain, r"^(\d+|[a-z]) (?=redistribution|neither)", "")
    return F.regexp_replace(plain, HOLDER, "neither the name of the copyright holder nor the names of its contributors may ")


def rule_holds(sentences: Column, rule: list[str]) -> Column:
    """Whether the identifiers of ``rule`` occur in this order, others between them or not."""
    text = F.concat(F.lit("|"), F.array_join(sentences, "||"), F.lit("|"))
    return text.rlike(".*".join(rf"\|{name}\|" for name in rule))


def find_licences(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The licences that texts name or contain.

    Returns (id, sentences, licences), one row for every row of ``docs``
    with a known licence sentence: the identifiers of those sentences in
    order, and the sorted names of the licences whose rules they meet (empty
    if a sentence stands without the rest of its licence). Null and empty
    texts have none. Other columns are ignored.
    """
    known = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (text, name)])
    # A notice may stand on a line of its own between lines of other text, or
    # run over several lines, so both readings of line ends are tried, on one
    # sentence after the other to keep the order of the text.
    text = docs[text_column]

    def names_in(sentence: Column) -> Column:
        whole = F.array(F.element_at(known, normalise(sentence)))
        lines = F.transform(F.split(sentence, "\n"), lambda line: F.element_at(known, normalise(line)))
        return F.when(sentence.contains("\n"), F.concat(whole, lines)).otherwise(whole)

    known_names = F.flatten(F.transform(F.split(text, SENTENCE_END), names_in))
    found = docs.where(text.rlike(MARKS)).select(docs[id_column], F.array_compact(known_names).alias("sentences"))
    found = found.where(F.size("sentences") > 0)
    sentences = F.col("sentences")
    names = []
    for licence, rule in RULES:
        longer = [r for _, r in RULES if len(r) > len(rule) and r[: len(rule)] == rule]
        holds = rule_holds(sentences, rule)
        for other in longer:
            holds = holds & ~rule_holds(sentences, other)
        names.append(F.when(holds, F.lit(licence)))
    licences = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    return found.withColumn("licences", licences)
