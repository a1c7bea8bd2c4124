"""License texts and notices in documents, found by patience alignment.

Words that occur once in the text and once in a template are anchors; the longest run of anchors in the
same order on both sides is kept, and the gaps between them are aligned in the same way, with words that
are unique within the gap.  Coverage is the share of the template's words that align within a stretch of
text not much longer than the template.

Results for odd input: null, empty and blank texts have no license; repeated rows are each reported; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from layerflow.llm.texts import read_documents

def _gnu_notices() -> dict[str, str]:
    found = {}
    for name, kind, version, date in (
            ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
            ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
            ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007")):
        title = f"GNU {kind} Public License"
        found |= {
            f"{name}-or-later header": "This program is free software: you can redistribute it and/or modify it under the terms "
                                       f"of the «{title}» as published by the Free Software Foundation, either «version "
                                       f"{version} of the License», or (at your option) any «later version»",
            f"{name}-or-later notice": f"under the «{title}, version {version} or later»",
            f"{name}-or-later any": f"under the «{title}, version {version} or any later version»",
            f"{name}-only header": f"under the terms of the «{title} version {version} as published» by the Free Software "
                                   "Foundation",
            f"{name}-only published": f"under the terms of the «{title}» as published by the Free Software «Foundation, "
                                      f"version {version}»",
            f"{name}-only notice": f"licensed under the «{title}, version {version}»",
            f"{name}-only short": f"licensed under the «{title} v{version}»",
            f"{name}-only text": f"«{title} Version {version}, {date}»",
        }
    return found


def _creative_commons_notices() -> dict[str, str]:
    parts = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    found = {}
    for version, area in (("4.0", "International"), ("3.0", "Unported")):
        for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            title = "-".join(parts[c] for c in code.split("-"))
            if version == "3.0":
                title = title.replace("NoDerivatives", "NoDerivs")
            found |= {
                f"CC-{code}-{version}": f"This work is licensed under a «Creative Commons {title} {version} {area}» License",
                f"CC-{code}-{version} short": f"Licensed under «CC {code} {version}»",
                f"CC-{code}-{version} link": f"«creativecommons.org/licenses/{code.lower()}/{version}»",
            }
    return found | {
        f"CC-{code}-4.0 text": f"«Creative Commons {'-'.join(parts[c] for c in code.split('-'))} 4.0 International Public License»"
        for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")}


_BINARY_FORM = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                "following disclaimer in the documentation and/or other materials provided with the ")
_ENDORSE = ("the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
            "derived from this software without specific prior written permission")
_PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
               "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
               "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
               "Software, and to permit persons to whom the Software is furnished to ")
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "

#: Standard headers, notices and texts by SPDX identifier and, after a space, what tells those of one license
#: apart.  Words in «» must stand together: they distinguish licenses that share most of their wording.  Long
#: texts are known by their titles or first sentences.  "All rights reserved" is reported wherever it stands,
#: also beside a license.
NOTICES = {
    "Apache-2.0": "Licensed under the «Apache License, Version 2.0»",
    "Apache-2.0 short": "Licensed under the «Apache License 2.0»",
    "Apache-2.0 name": "Licensed under the «Apache 2.0 License»",
    "Apache-2.0 text": "«Apache License Version 2.0, January 2004»",
    "MIT": "Released under the «MIT License»",
    "MIT licensed": "Licensed under the «MIT License»",
    "MIT distributed": "Distributed under the «MIT License»",
    "MIT text": _PERMISSION + "«do so, subject to»",
    "MIT-0 text": _PERMISSION + "«do so. THE SOFTWARE IS» PROVIDED",
    "ISC text": _ANY_PURPOSE + "«hereby granted, provided that» the above copyright notice and this permission notice appear "
                               "in all copies",
    "0BSD text": _ANY_PURPOSE + "«hereby granted. THE SOFTWARE» IS PROVIDED \"AS IS\"",
    "BSD-2-Clause": "Licensed under the «BSD 2-Clause» License",
    "BSD-2-Clause text": _BINARY_FORM + "«distribution. THIS SOFTWARE IS» PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
                                        "\"AS IS\"",
    "BSD-3-Clause": "Licensed under the «BSD 3-Clause» License",
    "BSD-3-Clause text": _BINARY_FORM + "«distribution. Neither» " + _ENDORSE,
    "BSD-3-Clause numbered": _BINARY_FORM + "«distribution. 3. Neither» " + _ENDORSE,
    "BSD-4-Clause text": "All advertising materials mentioning features or use of this software must display the following "
                         "acknowledgement: This product includes software developed by",
    "MPL-2.0": "This Source Code Form is subject to the terms of the «Mozilla Public License, v. 2.0»",
    "MPL-2.0 text": "«Mozilla Public License Version 2.0»",
    "EPL-1.0": "made available under the terms of the «Eclipse Public License v1.0»",
    "EPL-2.0": "made available under the terms of the «Eclipse Public License 2.0»",
    "EPL-2.0 version": "made available under the terms of the «Eclipse Public License v2.0»",
    "BSL-1.0": "Distributed under the «Boost Software License, Version 1.0»",
    "BSL-1.0 text": "«Boost Software License - Version 1.0 - August 17th, 2003»",
    "Zlib text": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
                 "to alter it and redistribute it freely, subject to the following restrictions",
    "Unlicense text": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                      "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
                      "binary, for any purpose, commercial or non-commercial, and by any means",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
               "this work",
    "CC0-1.0 text": "«CC0 1.0 Universal»",
    "CC0-1.0 link": "«creativecommons.org/publicdomain/zero/1.0»",
    "LicenseRef-proprietary": "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and "
                              "confidential",
    "LicenseRef-all-rights-reserved": "«All rights reserved»",
    **_gnu_notices(),
    **_creative_commons_notices(),
}
#: What turns a notice for one version into one for later versions too.
OR_LATER = re.compile(r"(0 )?(of the licen[sc]e )?or (at your option )?(any |a )?(later|newer|higher)\b")
MIN_COVERAGE = 0.85
#: A matched stretch may be this much longer than its template.
MAX_STRETCH = 1.5
WORD = re.compile(r"[^\W_]+")


def increasing(values: list[int]) -> list[int]:
    """Indexes of a longest strictly increasing subsequence."""
    tails: list[int] = []
    at: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        k = bisect_left(tails, value)
        before[i] = at[k - 1] if k else -1
        if k == len(tails):
            tails.append(value)
            at.append(i)
        else:
            tails[k], at[k] = value, i
    chain, i = [], at[-1] if at else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending on both sides."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and text[a0] == template[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and text[a1 - 1] == template[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        wanted = {w: k for k, w in enumerate(template[b0:b1], b0)}
        in_template, in_text = Counter(template[b0:b1]), Counter(w for w in text[a0:a1] if w in wanted)
        anchors = [(i, wanted[text[i]]) for i in range(a0, a1)
                   if in_text.get(text[i]) == 1 and in_template[text[i]] == 1]
        chain = [anchors[i] for i in increasing([b for _, b in anchors])]
        if chain:
            pairs += chain
            ends = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(ends, ends[1:])]
    return sorted(pairs)


class Templates:
    """Notices split into words, with what is needed to rule them out quickly."""

    def __init__(self, notices: Mapping[str, str], min_coverage: float = MIN_COVERAGE):
        self.min_coverage = min_coverage
        self.words = {name: WORD.findall(text.lower()) for name, text in notices.items()}
        self.counts = {name: Counter(words) for name, words in self.words.items()}
        self.phrases = {name: [WORD.findall(x.lower()) for x in re.findall("«(.*?)»", text, re.S)]
                        for name, text in notices.items()}
        self.needed = {name: {w for phrase in phrases for w in phrase} for name, phrases in self.phrases.items()}

    def is_own(self, text: list[str], first: int, last: int, name: str) -> bool:
        """Whether a matched stretch has the template's distinguishing phrases and is not continued by "or later"."""
        stretch = f" {' '.join(text[first:last + 1])} "
        return (all(f" {' '.join(phrase)} " in stretch for phrase in self.phrases[name])
                and not (name.split(" ")[0].endswith("-only") and OR_LATER.match(" ".join(text[last + 1:last + 12]))))

    def coverage(self, text: list[str], name: str) -> float:
        """Largest share of the template's words aligned within one stretch of the text, 0 if it is too small.

        The text is aligned in overlapping stretches, so that a word that occurs again elsewhere can
        still be an anchor.
        """
        template, counts = self.words[name], self.counts[name]
        n, length = len(template), max(int(len(template) * MAX_STRETCH), len(template) + 2)
        need, best = self.min_coverage * n, 0
        places = [i for i, w in enumerate(text) if w in counts]
        start, done = 0, -1
        for end, place in enumerate(places):
            while places[start] <= place - length:
                start += 1
            # enough of the template's words close together, and not within the stretch aligned last
            if end - start + 1 >= need and place > done:
                stretch = text[places[start]:places[start] + 2 * length]
                if sum((Counter(stretch) & counts).values()) >= need:
                    pairs = align(stretch, template)
                    first = 0
                    for last, (a, _) in enumerate(pairs):
                        while pairs[first][0] <= a - length:
                            first += 1
                        if last - first + 1 >= max(need, best + 1) and self.is_own(
                                text, places[start] + pairs[first][0], places[start] + a, name):
                            best = last - first + 1
                    done = places[start] + length - 1
        return best / n if n else 0.0

    def find(self, text: str | None) -> dict[str, float]:
        words = WORD.findall((text or "").lower())
        known = set(words)
        found = {}
        for name, counts in self.counts.items():
            if (self.needed[name] <= known
                    and sum(n for w, n in counts.items() if w in known) >= self.min_coverage * counts.total()):
                share = self.coverage(words, name)
                if share >= self.min_coverage:
                    found[name] = share
        return found


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, licenses, coverage`` for every row: the licenses found and the largest coverage.

    A license is named by its notice's name up to the first space.
    """
    notices = dict(notices)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(notices, min_coverage)
        for batch in batches:
            found = [templates.find(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "licenses": [sorted({name.split(" ")[0] for name in f}) for f in found],
                                "coverage": [max(f.values(), default=0.0) for f in found]})

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, licenses array<string>, coverage double")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_licenses(read_documents(spark, source_dir))
