"""Licence notices among ordinary lines."""

import random

from rollcall.llm import licences

PLAIN = "river stone window license plate garden the under public version morning paper all work right summer released source copy".split()


def test_notices_are_found_in_their_lines(spark, no_docs):
    """All texts are made up around public licence notices."""
    draw = random.Random(3)
    line = lambda: " ".join(draw.choices(PLAIN, k=draw.randint(1, 30)))
    rows, expected = [], {}
    for i in range(200):
        lines, own = [line() for _ in range(draw.randint(1, 6))], []
        if i % 4 == 0:
            family, notice = licences.NOTICES[i // 4 % len(licences.NOTICES)]
            at = draw.randint(0, len(lines))
            lines.insert(at, notice.upper() if i % 3 else f"Copyright 2020 Ann. {notice}")
            own = [(at, family)]
        rows.append((i, "\n".join(lines), 1))
        expected[i] = own
    rows += [(300, None, 1), (301, "", 1), (302, "\n\n", 1), (303, "river " * 20000 + "\nReleased under the MIT License.", 1), (304, "All rights", 1)]
    rows += [(None, "All rights reserved.", 1), (305, "MIT", 1), (305, "MIT", 1)]
    expected |= {300: [], 301: [], 302: [], 303: [(1, "mit")], 304: [], None: [(0, "reserved")], 305: []}
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string, label int").repartition(3)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: [(n.paragraph, n.family) for n in r.notices] for r in found} == expected
    assert all(r.families == sorted({n.family for n in r.notices}) for r in found)


def test_other_wordings_and_notices_within_prose(spark):
    """All texts are made up around public licence names."""
    draw = random.Random(5)
    prose = lambda size: " ".join(draw.choices(PLAIN[:5] + PLAIN[9:], k=size))
    wordings = [
        ("mit", "Licensed under the MIT License."), ("bsd", "Licensed under the BSD License."), ("bsd", "Distributed under the 3-Clause BSD license"),
        ("cc-by", "Licensed under CC BY 3.0"), ("cc-by", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
        ("cc-by-sa", "Available under CC-BY-SA 3.0"), ("cc-by-nc", "Published under a Creative Commons Attribution-NonCommercial 2.5 Generic licence"),
        ("gpl", "Released under the terms of the GNU GPLv2"), ("apache", "SPDX-License-Identifier: Apache-2.0"), ("mpl", "Released under the Mozilla Public License 2.0"),
    ]
    texts = [(f, t) for f, w in wordings for t in (w, f"{prose(300)} {w}", f"{prose(90)}. {w} {prose(90)}")] + [(None, prose(300)) for _ in range(20)]
    rows = [(i, t) for i, (_, t) in enumerate(texts)] + [(99, "Ann wrote this under a licence that is not known here")]
    found = {r.doc_id: r.families for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    wrong = [(f, found[i], t[-90:]) for i, (f, t) in enumerate(texts) if found[i] != [f] * bool(f)]
    assert not wrong and found[99] == []


def test_empty_table(no_docs):
    assert licences.scan_licences(no_docs).count() == 0
