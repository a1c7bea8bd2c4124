import random

from odd_rows import odd_documents

from layerflow.llm.licenses import NOTICES, Templates, align, scan_licenses


def test_alignment_is_a_common_subsequence():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randint(0, 12))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[k] for i, k in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
    assert len(align(list("xabcdey"), list("abQcde"))) == 5


def test_notices_are_found_in_long_texts_and_with_small_changes():
    rng = random.Random(4)
    filler = [rng.choice("the of under version license public this work words go on".split()) for _ in range(3000)]
    templates = Templates(NOTICES)
    for name, notice in NOTICES.items():
        words = notice.split()
        if len(words) > 20:
            words[7:7] = ["really"]
            del words[15]
        text = " ".join([*filler[:1500], *words, *filler[1500:]])
        assert name in templates.find(text), name
    assert templates.find("The version of the public license under which this work is, well, a work.") == {}


def licenses_in(text):
    return sorted({name.split(" ")[0] for name in Templates(NOTICES).find(text)})


def test_licenses_of_like_wording_are_told_apart():
    header = ("This {0} is free software: you can redistribute it and/or modify\n * it under the terms of the GNU {1} Public License "
              "as published by\n * the Free Software Foundation, either version {2} of the License, or\n * (at your option) any later "
              "version.\n * This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY")
    assert licenses_in(header.format("program", "General", "3")) == ["GPL-3.0-or-later"]
    assert licenses_in(header.format("program", "General", "2")) == ["GPL-2.0-or-later"]
    assert licenses_in(header.format("library", "Lesser General", "2.1")) == ["LGPL-2.1-or-later"]
    assert licenses_in(header.format("program", "Affero General", "3")) == ["AGPL-3.0-or-later"]
    assert licenses_in("Licensed under the GNU General Public License, version 2.") == ["GPL-2.0-only"]
    assert licenses_in("Licensed under the GNU General Public License, version 2 or later.") == ["GPL-2.0-or-later"]
    assert licenses_in("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.") == [
        "CC-BY-SA-4.0"]
    assert licenses_in("Licensed under the Apache License, Version 1.1") == []
    assert licenses_in("(c) Example Inc. All rights reserved.") == ["LicenseRef-all-rights-reserved"]


def test_bsd_texts():
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
             "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
             "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
             "distribution. ")
    third = ("3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
    assert licenses_in(start + end) == ["BSD-2-Clause"]
    assert licenses_in(start + third + end) == licenses_in(start + third[3:] + end) == ["BSD-3-Clause"]


def test_odd_rows(spark, odd_documents):
    rows = scan_licenses(odd_documents).collect()
    assert len(rows) == 8 and all(r.licenses == [] and r.coverage == 0 for r in rows)
    assert scan_licenses(odd_documents.limit(0)).count() == 0
