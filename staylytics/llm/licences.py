"""Licence notices recognised by the order of their sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Sentences of common licence notices, lower-cased with single spaces for punctuation.  A star stands for a name.
SENTENCES = {
    "mit_named": "released under the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as_is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "apache_named": "licensed under the apache license version 2 0",
    "apache_header": "licensed under the apache license version 2 0 the license",
    "apache_use": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "gpl3_named": "this work is licensed under the gnu general public license version 3",
    "gpl_free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl_hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc_by_nc_named": "licensed under cc by nc 4 0",
    "cc_by_named": "licensed under cc by 4 0",
    "bsd_terms": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "mpl_named": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "gpl2_free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "lgpl21_free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl3_free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "agpl_free": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "boost_named": "distributed under the boost software license version 1 0",
    "epl_named": "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at https www eclipse org legal epl 2 0",
    "cc0_waived": "to the extent possible under law * has waived all copyright and related or neighboring rights to this work",
    "cc_by_full": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc_by_sa_full": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
}

# Licence and the sentences that name it, in order; the first rule that fits at a place wins.
RULES = [
    ("BSD-3-Clause", ["bsd_terms", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_terms", "bsd_source", "bsd_binary"]),
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("MIT", ["mit_named"]),
    ("Apache-2.0", ["apache_header", "apache_use", "apache_copy"]),
    ("Apache-2.0", ["apache_header", "apache_use"]),
    ("Apache-2.0", ["apache_named"]),
    ("GPL-3.0-or-later", ["gpl_free", "gpl_hope"]),
    ("GPL-3.0-or-later", ["gpl_free"]),
    ("GPL-3.0", ["gpl3_named"]),
    ("CC-BY-NC-4.0", ["cc_by_nc_named"]),
    ("CC-BY-4.0", ["cc_by_named"]),
    ("MPL-2.0", ["mpl_named"]),
    ("GPL-2.0-or-later", ["gpl2_free", "gpl_hope"]),
    ("GPL-2.0-or-later", ["gpl2_free"]),
    ("LGPL-2.1-or-later", ["lgpl21_free"]),
    ("LGPL-3.0-or-later", ["lgpl3_free"]),
    ("AGPL-3.0-or-later", ["agpl_free", "gpl_hope"]),
    ("AGPL-3.0-or-later", ["agpl_free"]),
    ("ISC", ["isc_grant"]),
    ("0BSD", ["0bsd_grant"]),
    ("Zlib", ["zlib_grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost_named"]),
    ("EPL-2.0", ["epl_named"]),
    ("CC0-1.0", ["cc0_waived"]),
    ("CC-BY-4.0", ["cc_by_full"]),
    ("CC-BY-SA-4.0", ["cc_by_sa_full"]),
]

# Licences that a line like "SPDX-License-Identifier: MIT" may name.
_IDENTIFIERS = sorted({licence for licence, _ in RULES} | {"GPL-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only"})
SENTENCES |= {f"spdx_{i}": "spdx license identifier " + i.lower().replace("-", " ").replace(".", " ") for i in _IDENTIFIERS}
RULES += [(i, [f"spdx_{i}"]) for i in _IDENTIFIERS]
#: Words that a name in a notice may have.
NAME_WORDS = 12


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Find licence notices in ``docs`` (doc_id, text).

    Known sentences are found wherever they start and end at a line break or at
    a full stop, semicolon, colon, exclamation or question mark followed by
    space; line breaks and marks inside them don't matter, so wrapped notices
    and notices in comments are found too.  A star in a sentence stands for a
    name of up to ``NAME_WORDS`` words.  Known sentences become one
    character each; a document's characters, in order, are matched against the
    rules.  Returns one row per doc_id: ``licences`` (in order of appearance,
    repeats included) and ``n_known_sentences``; both empty for null or empty
    texts.  Rows that share a doc_id are read as one document.
    """
    letters = {name: chr(0x4E00 + i) for i, name in enumerate(sentences)}
    names = {"".join(letters[s] for s in parts): licence for licence, parts in reversed(rules)}
    pattern = "|".join("".join(letters[s] for s in parts) for _, parts in rules)

    # Line breaks mark where a sentence may start or end; the number of a list item, as in "1)", belongs to the break.
    broken = F.regexp_replace(F.concat(F.lit("\n"), F.lower("text"), F.lit("\n")),
                              r"(?:[\r\n]|(?<=[.;:!?])\s)[^\p{L}\p{N}]*(?:[0-9a-z]\)\s+)?", "\n")
    plain = F.regexp_replace(broken, r"[^\p{L}\p{N}\n]+", " ")
    # Of sentences that start alike the longest counts.
    gap = r"(?: \n?|\n)"
    for text in sentences.values():
        if " * " in text:
            head, tail = (part.replace(" ", gap) for part in text.split(" * "))
            plain = F.regexp_replace(plain, rf"(?<=\n)({head})(?:{gap}[^ \n]+){{1,{NAME_WORDS}}}?({gap}{tail})(?= ?\n)", "$1$2")
    sentences = {name: text.replace(" * ", " ") for name, text in sentences.items()}
    known = "|".join(text.replace(" ", gap) for text in sorted(sentences.values(), key=len, reverse=True))
    matches = F.regexp_extract_all(plain, F.lit(rf"(?<=\n)({known})(?= ?\n)"), F.lit(1))
    lettering = F.create_map(*[F.lit(v) for name, text in sentences.items() for v in (text, letters[name])])
    read = F.array_join(F.transform(matches, lambda m: lettering[F.regexp_replace(m, r"\s+", " ")]), "")
    naming = F.create_map(*[F.lit(v) for pair in names.items() for v in pair])
    found = (docs.select("doc_id", F.coalesce(read, F.lit("")).alias("letters")).groupBy("doc_id")
             .agg(F.array_join(F.sort_array(F.collect_list("letters")), "").alias("letters")))
    return found.select("doc_id", F.transform(F.regexp_extract_all("letters", F.lit(f"({pattern})"), F.lit(1)), lambda m: naming[m]).alias("licences"),
                        F.length("letters").cast("long").alias("n_known_sentences"))
