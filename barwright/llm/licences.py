"""Recognise licences by their sentences.

Texts are cut into sentences, and each sentence, reduced to lower-case words, is looked
up among known licence sentences.  A line break may end a sentence or only wrap it, so
sentences are looked up whole as well as line by line.  What a document has of them, in
order, is one sequence of identifiers for each way; a licence is found where the sequence
of one of its rules occurs in either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import read

#: Known sentences of licence notices and texts, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-compliance": "you may not use this file except in compliance with the License",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "cc-by-nc4-notice": "Licensed under CC BY-NC 4.0",
    "cc-by4-notice": "Licensed under CC BY 4.0",
    "cc0-notice": "Released under CC0 1.0",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl2-only-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "lgpl21-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "version-2-or-later": "either version 2 of the License, or (at your option) any later version",
    "version-2.1-or-later": "either version 2.1 of the License, or (at your option) any later version",
    "version-3-or-later": "either version 3 of the License, or (at your option) any later version",
    "mpl2-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-disclaimer": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
}
#: Names that one-line notices give to licences.
NAMES = {
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0"),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-SA-3.0": ("CC BY-SA 3.0", "a Creative Commons Attribution-ShareAlike 3.0 Unported License"),
}
NOTICES = {f"{licence.lower()}-notice-{i}-{k}": (licence, f"{start} under {name}") for licence, names in NAMES.items() for i, name in enumerate(names) for k, start in enumerate(("Licensed", "Released", "This work is licensed"))}
SENTENCES |= {key: text for key, (_, text) in NOTICES.items()}
#: Sequences of sentences that stand for a licence; the sentences follow one another among those known.
RULES = [
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("CC-BY-NC-4.0", ("cc-by-nc4-notice",)),
    ("CC-BY-4.0", ("cc-by4-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("GPL-2.0-or-later", ("gpl2-terms",)),
    ("GPL-2.0-or-later", ("gpl-terms", "version-2-or-later")),
    ("GPL-2.0-only", ("gpl2-only-terms",)),
    ("GPL-3.0-or-later", ("gpl-terms", "version-3-or-later")),
    ("LGPL-2.1-or-later", ("lgpl21-terms",)),
    ("LGPL-2.1-or-later", ("lgpl-terms", "version-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl3-terms",)),
    ("LGPL-3.0-or-later", ("lgpl-terms", "version-3-or-later")),
    ("AGPL-3.0-or-later", ("agpl3-terms",)),
    ("MPL-2.0", ("mpl2-form",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-disclaimer")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    *((licence, (key,)) for key, (licence, _) in NOTICES.items()),
]
#: Sentences end at marks and at lines without a letter or digit.
ENDS = r"(?<=[.:;!?])\s+|(?>\r\n|[\r\n])[^\p{L}\p{N}]*[\r\n]"


def normalised(sentence: Column) -> Column:
    """Lower-case words with single spaces; marks, spacing and the holders' names in BSD texts are dropped."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, "^(neither the name of|this software is provided by) .{1,300}? (nor the names of|as is and any) ", "$1 $2 ")


def licences(docs: DataFrame, sentences: dict[str, str] | None = None, rules: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """``doc_id``, ``licence`` and the identifiers of ``sentences`` for each licence found in ``docs``.

    Null and empty texts hold none.  A document with several licences has a row for
    each; repeated rows of a document count as one text that repeats.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = F.map_from_entries(F.array(*(F.struct(normalised(F.lit(text)), F.lit(name)) for name, text in sentences.items())))
    shortest = min(map(len, sentences.values())) // 2
    look_up = lambda x: F.try_element_at(known, normalised(x))
    found = docs.select("doc_id", F.posexplode(F.split("text", ENDS)).alias("place", "sentence")).filter(F.length("sentence") >= shortest)
    lines = F.filter(F.split("sentence", r"[\n\r]+"), lambda x: F.length(x) >= shortest)
    found = found.select("doc_id", "place", look_up(F.col("sentence")).alias("whole"), F.array_compact(F.transform(lines, look_up)).alias("lines"))
    found = found.filter("whole is not null or size(lines) > 0")
    ids = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("place", "whole", "lines"))).alias("found"))
    whole = lambda x: F.array(x["whole"])
    joined = lambda pick: F.array_join(F.flatten(F.transform("found", pick)), " ")
    by_sentence = joined(lambda x: F.when(x["whole"].isNull(), x["lines"]).otherwise(whole(x)))
    by_line = joined(lambda x: x["lines"])
    both = F.flatten(F.transform("found", lambda x: F.when(x["whole"].isNull() | (x["lines"] == whole(x)), x["lines"]).otherwise(F.concat(whole(x), x["lines"]))))
    ids = ids.select("doc_id", both.alias("sentences"), F.concat(F.lit(" "), by_sentence, F.lit(" | "), by_line, F.lit(" ")).alias("sequences"))
    hits = F.array(*(F.when(F.col("sequences").contains(f" {' '.join(rule)} "), F.lit(name)) for name, rule in rules))
    return ids.select("doc_id", F.explode(F.array_distinct(F.array_compact(hits))).alias("licence"), "sentences")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences found in all documents."""
    return licences(read(spark, data_dir, "documents"))
