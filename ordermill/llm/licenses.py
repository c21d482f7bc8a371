"""Licences named or quoted in texts, recognised by their sentences.

The places where a sentence may begin or end are marked in a text, and known licence
sentences are looked up between them, however their lines are wrapped.  The identifiers
found, in order, are matched against rules.  A rule is an
ordered list of identifiers.  Rules are tried from the most specific on, and a sentence
that one has used is gone for the next, so the sentences that BSD-3-Clause shares with
BSD-2-Clause don't report both.

Everything runs as SQL expressions on one row per text, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence sentences by identifier.  Case, punctuation and white space don't matter.
SENTENCES = {
    "GrantMIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "NoticeMIT": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "AsIsMIT": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "NameMIT": "Released under the MIT License.",
    "NameMIT2": "Licensed under the MIT License.",
    "NameMIT3": "This project is licensed under the MIT License.",
    "GrantISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "GrantBSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "SourceBSD": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "BinaryBSD": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "EndorseBSD": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "NameApache2": "Licensed under the Apache License, Version 2.0.",
    "GrantApache2": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "ComplyApache2": "you may not use this file except in compliance with the License.",
    "NameGPL3": "This work is licensed under the GNU General Public License, version 3.",
    "NameGPL2": "This work is licensed under the GNU General Public License, version 2.",
    "GrantGPL2Plus": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "GrantGPL3Plus": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GrantLGPL21Plus": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "GrantMPL2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "NameCCBY4": "Licensed under CC BY 4.0.",
    "NameCCBYSA4": "Licensed under CC BY-SA 4.0.",
    "NameCCBYNC4": "Licensed under CC BY-NC 4.0.",
    "NameCCBYND4": "Licensed under CC BY-ND 4.0.",
    "LongCCBY4": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "LongCCBYSA4": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "LongCCBYNC4": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "GrantUnlicense": "This is free and unencumbered software released into the public domain.",
}

#: Licence and the sentences that show it, in order; the first rule that fits takes its sentences.
RULES = [
    ("MIT", ["GrantMIT", "NoticeMIT", "AsIsMIT"]), ("MIT", ["GrantMIT", "NoticeMIT"]),
    ("MIT", ["NameMIT"]), ("MIT", ["NameMIT2"]), ("MIT", ["NameMIT3"]),
    ("ISC", ["GrantISC"]),
    ("BSD-3-Clause", ["GrantBSD", "SourceBSD", "BinaryBSD", "EndorseBSD"]), ("BSD-2-Clause", ["GrantBSD", "SourceBSD", "BinaryBSD"]),
    ("Apache-2.0", ["GrantApache2", "ComplyApache2"]), ("Apache-2.0", ["GrantApache2"]), ("Apache-2.0", ["NameApache2"]),
    ("GPL-3.0-only", ["NameGPL3"]), ("GPL-2.0-only", ["NameGPL2"]),
    ("GPL-2.0-or-later", ["GrantGPL2Plus"]), ("GPL-3.0-or-later", ["GrantGPL3Plus"]), ("LGPL-2.1-or-later", ["GrantLGPL21Plus"]),
    ("MPL-2.0", ["GrantMPL2"]),
    ("CC-BY-4.0", ["NameCCBY4"]), ("CC-BY-4.0", ["LongCCBY4"]), ("CC-BY-SA-4.0", ["NameCCBYSA4"]), ("CC-BY-SA-4.0", ["LongCCBYSA4"]),
    ("CC-BY-NC-4.0", ["NameCCBYNC4"]), ("CC-BY-NC-4.0", ["LongCCBYNC4"]), ("CC-BY-ND-4.0", ["NameCCBYND4"]),
    ("Unlicense", ["GrantUnlicense"]),
]

#: Sentences end at a mark before white space, at an empty line, and before a line that begins like a sentence or a list item;
#: a list mark after that stands by itself.
BREAKS = (r"(?:^|(?<=[.;:!?])\s+|\n\s*\n|\n(?=[\s#/*;-]*(?:[A-Z][a-z]|[0-9]+[.)]|\([a-z0-9]\))))"
          r"([\s#/*;-]*(?:[0-9]+[.)](?![0-9])|\([a-z0-9]\)))?")
#: Every known sentence has one of these, so texts without any are passed over.
HINT = r"(?i)licen[sc]e|permission|redistribut|copyright|warranty|domain"


def normalised(text: Column) -> Column:
    """Words and numbers in lower case, parted by a line break where a sentence may end and by a space elsewhere."""
    marked = F.regexp_replace(text, BREAKS, "\x1e$1\x1e")
    plain = F.lower(F.regexp_replace(marked, r"[^\p{L}\p{N}.\x1e]+|\.(?![0-9])", " "))
    return F.concat(F.regexp_replace(F.regexp_replace(plain, " *\x1e[ \x1e]*", "\n"), " +", " "), F.lit("\n"))


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the arrays ``_sentences`` and ``_licenses`` added.

    ``_sentences`` has the identifiers of known sentences in order of the text;
    ``_licenses`` the distinct licences that the rules find in them.  A sentence that no
    rule uses stays visible in the first only.  Null and empty texts have two empty
    arrays.  Repeated rows get the same arrays.
    """
    # A known sentence may itself be broken anywhere, by its own marks or by the width of a line.
    words = {" ".join(re.findall(r"[^\W_]+(?:\.[0-9]+)*", sentence.lower())): name for name, sentence in SENTENCES.items()}
    any_known = "|".join(re.escape(w).replace("\\ ", "[ \n]") for w in sorted(words, key=len, reverse=True))
    known = F.create_map(*(F.lit(x) for pair in words.items() for x in pair))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    seen = F.regexp_extract_all(normalised(text), F.lit(f"(?<=\n)(?:{any_known})(?= ?\n)"), F.lit(0))
    found = F.when(text.rlike(HINT), F.transform(seen, lambda s: F.element_at(known, F.translate(s, "\n", " "))))
    found = F.coalesce(found, F.array().cast("array<string>"))

    # A rule fits if its sentences follow each other, others in between or not; identifiers are words in a string.
    between = r"((?: \w+)*?)"
    rules = F.array(*(F.struct(
        F.lit(name).alias("license"), F.lit(between.join(f" {s}(?= |$)" for s in parts)).alias("pattern"),
        F.lit("".join(f"${k}" for k in range(1, len(parts)))).alias("rest")) for name, parts in RULES))
    start = F.struct(F.concat(F.lit(" "), F.array_join("_sentences", " ")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(fits, F.regexp_replace(state["left"], rule["pattern"], rule["rest"])).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_union(state["found"], F.array(rule["license"]))).otherwise(state["found"]).alias("found"))

    licenses = F.when(F.size("_sentences") > 0, F.aggregate(rules, start, apply, lambda state: state["found"]))
    return docs.withColumn("_sentences", found).withColumn("_licenses", F.coalesce(licenses, F.array().cast("array<string>")))
