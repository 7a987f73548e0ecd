"""Licence notices in their standard wording, changed, moved, and mixed with other text."""

import random


from tessera.llm.license_notices import NOTICES
from tessera.llm.license_scan import scan_licenses

DOCS = "doc_id BIGINT, text STRING"

HEADERS = {
    "gpl-3.0": "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
    "gpl-2.0": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
    "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}
HEADERS |= {label: notice for label, notice, _ in NOTICES if label in ("apache-2.0", "mit", "isc", "bsd", "bsd-3-clause", "zlib")}


def _labels(spark, texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    return [set(r.labels.split(",")) - {"", "gpl", "apache"} for r in sorted(rows, key=lambda r: r.doc_id)]


def _filler(rng, n):
    return " ".join(rng.choices("the of software use in terms file value return list copy any table with and".split(), k=n))


def test_standard_headers_are_found_alone_and_inside_texts(spark):
    rng = random.Random(3)
    texts = list(HEADERS.values()) + [f"{_filler(rng, 300)}\n{h}\n{_filler(rng, 300)}" for h in HEADERS.values()]
    assert _labels(spark, texts) == [{label} for label in HEADERS] * 2


def test_headers_with_two_other_words_changed_are_found(spark):
    keys = {label: {w for n, _, phrases in NOTICES if n == label for p in phrases for w in p.lower().split()} for label in HEADERS}
    rng = random.Random(4)
    texts = []
    for label, header in HEADERS.items():
        words = header.split()
        free = [i for i, w in enumerate(words) if w.lower() not in keys[label]]
        for i in rng.sample(free, 2):
            words[i] = "changed"
        texts.append(" ".join(words))
    assert _labels(spark, texts) == [{label} for label in HEADERS]


def test_scattered_words_and_distant_versions_are_no_notice(spark):
    rng = random.Random(5)
    shuffled = HEADERS["isc"].split()
    rng.shuffle(shuffled)
    far = f"{HEADERS['gpl-2.0']} {_filler(rng, 80)} see version 3 of the License"
    phrase_only = f"{_filler(rng, 80)} with or without fee is hereby granted {_filler(rng, 80)}"
    assert _labels(spark, [" ".join(shuffled), far, phrase_only]) == [set(), {"gpl-2.0"}, set()]


def test_odd_rows(spark):
    both = f"{HEADERS['gpl-3.0']}\n\n{HEADERS['lgpl-2.1']}"
    assert _labels(spark, [None, "", "!!", both, both, "wörter " * 200_000 + HEADERS["isc"]]) == [
        set(), set(), set(), {"gpl-3.0", "lgpl-2.1"}, {"gpl-3.0", "lgpl-2.1"}, {"isc"},
    ]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_own_notices(spark):
    notices = spark.createDataFrame([("house", "for use within the house only", ["the house"])], "label STRING, notice STRING, phrases ARRAY<STRING>")
    docs = spark.createDataFrame([(1, "For use within THE HOUSE only!"), (2, "mit license, the house")], DOCS)
    assert {r.doc_id: r.labels for r in scan_licenses(docs, notices).collect()} == {1: "house", 2: "mit"}
