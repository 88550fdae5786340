"""License labels against plain matching, and the rules' order. Texts are made up."""

import re
from itertools import product
from re import _constants as op
from re import _parser

import pytest

from eventide.llm.jobs import license_statements
from eventide.llm.licenses import Rule, catalogue, find_licenses
from tests.conftest import data_dir

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def base(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    hits = sorted((i, label) for p, label in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
    return len(words), len(hits), hits[0][0] if hits else None, hits[-1][0] if hits else None, ",".join(sorted({h[1] for h in hits}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_base_phrases_equal_plain_matching(spark, scale):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir(scale)}/documents.parquet").collect()}
    rows = license_statements(spark, data_dir(scale)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: base(t) for i, t in texts.items()}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def labels(spark, *texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").selectExpr("*", "1 as matches", "2 as label")
    return [(r.labels, r.score) for r in find_licenses(docs).orderBy("doc_id").collect()]


def samples(items):
    """Texts that a parsed regex matches, with each of its alternatives in one at least."""
    ways = []
    for kind, value in items:
        if kind is op.LITERAL:
            ways.append([chr(value)])
        elif kind is op.IN:
            ways.append([chr(v) for k, v in value if k is op.LITERAL] or [" "])
        elif kind is op.SUBPATTERN:
            ways.append(samples(value[3]))
        elif kind is op.BRANCH:
            ways.append([text for way in value[1] for text in samples(way)])
        elif kind is op.MAX_REPEAT:
            ways.append([""] * (value[0] == 0) + samples(value[2]))
        else:
            assert kind in (op.AT, op.ASSERT_NOT)
    return ["".join(way) for way in product(*ways)]


def test_every_match_has_its_keywords():
    for rule in catalogue():
        for text in samples(_parser.parse(rule.regex)):
            assert re.search(rule.regex, text) and all(w in text.lower() for w in rule.keywords), (rule, text)


def test_names_and_tags_of_one_license(spark):
    got = labels(spark, "released under the Expat license", "SPDX-License-Identifier: LGPL-2.1-or-later", "SPDX-License-Identifier: LGPL-3.0-only",
                 "GNU Lesser General Public License, version 2.1", "GNU Library General Public License v2")
    assert [found for found, _ in got] == [["mit"], ["lgpl-2.1"], ["lgpl-3.0"], ["lgpl-2.1"], ["lgpl-2.0"]]


def test_texts_that_name_no_license(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
    // of this software and associated documentation files (the "Software"), to deal"""
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met: ..."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
# purpose with or without fee is hereby granted, provided that the above copyright notice and"""
    gpl = """under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or"""
    three = bsd + "Neither the name of the owner nor the names of its\n contributors may be used to endorse or promote products derived from\n this software"
    got = labels(spark, mit, bsd, isc, gpl, three, "Permission to use this room is hereby granted")
    assert [found for found, _ in got] == [["mit"], ["bsd"], ["isc"], ["gpl-3.0"], ["bsd", "bsd-3-clause"], []]


def test_containment_and_priority(spark):
    got = labels(
        spark, None, "", "Released under the MIT License.", "SPDX-License-Identifier: GPL-3.0-or-later",
        "licensed under the GNU General Public License, version 3, see the ISC license", "MIT mit License to all",
        "GNU lesser General Public License. " * 300, "permit licenses", "All... RIGHTS\n reserved",
    )
    assert got == [([], 0), ([], 0), (["mit"], 0.95), (["gpl-3.0"], 1.0), (["gpl-3.0", "isc"], 0.95), (["mit"], 0.7),
                   (["lgpl"], 0.7), ([], 0), (["reserved"], 0.6)]
    assert labels(spark) == []


def test_many_matches_in_one_text(spark):
    # Made up for the test; each match begins within a word.
    docs = spark.createDataFrame([("ab c " * 100000,)], "text string")
    row = find_licenses(docs, [Rule("x", ["b c"], "b c", 1, 0.5), Rule("y", ["b"], "b", 0, 0.9), Rule("z", ["b c"], "b c", 1, 0.6)]).first()
    assert (row.n_words, row.labels, row.score) == (200000, ["x", "z"], 0.6)
    assert [(m.start, m.end, m.word) for m in row.matches if m.label == "x"] == [(5 * i + 1, 5 * i + 4, 2 * i + 1) for i in range(100000)]


def test_a_version_belongs_to_the_whole_name(spark):
    assert labels(spark, "GNU Affero General Public License, version 3") == [(["agpl-3.0"], 0.7)]
