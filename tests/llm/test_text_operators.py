import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carebridge.llm import decontamination, licence_texts, licences, page_text, personal_data, quality_rules
from carebridge.llm.words import text_blocks
from tests.llm.odd_rows import CLASHING, PROSE, odd_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text("ab#é\U0001f600 \n\t", max_size=60), max_size=8))
def test_measurements_equal_a_plain_count(texts):
    measured = quality_rules.measure(pa.array(texts, pa.string()))
    for k, text in enumerate(texts):
        assert tuple(int(measured[name][k]) for name in quality_rules.MEASURES[:5]) == counted(text)


def test_policies_and_ablations_use_the_ledger_only(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, "short"), (3, "# " * 50), (4, "word " * 50)], "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    kept = {row.doc_id: row.kept for row in quality_rules.apply_policy(ledger).collect()}
    assert kept == {1: True, 2: False, 3: False, 4: False}
    lost = {row.rule: (row.n_failed, row.n_only) for row in quality_rules.ablations(ledger).collect()}
    assert lost["few_words"] == (1, 1) and lost["symbols"] == (1, 0)


def test_books_are_kept_and_long_texts_of_few_words_are_not():
    random = Random(5)
    book, poor = (" ".join(f"word{k}" for k in random.choices(range(n), k=200_000)) for n in (15_000, 900))
    failed = quality_rules.failure_bits(quality_rules.measure(pa.array([book, poor])))
    assert (failed & quality_rules.policy_mask("v2") != 0).tolist() == [False, True]


def test_quality_rules_take_odd_rows(spark):
    docs = odd_documents(spark)
    assert quality_rules.rule_ledger(docs).count() == docs.count()
    kept = quality_rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.label) for r in kept.collect()) == [(0, "mine"), (1, "mine"), (2, "mine"), (3, "mine")]
    assert quality_rules.keep_passing(docs.limit(0)).count() == 0


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plainly_found(text):
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                yield f"{kind}:{match.start()}:{match.end()}"


def test_base_spans_equal_plain_patterns(spark):
    # Made-up addresses and numbers.
    texts = [
        "a@b.c%x@y.z.w q@@b.c .@x.y a@b.c-d_e@f.g", "\U0001f600é a@b.co, 1.2.3.4.5.6.7.8 999.1.1.1 0001.002.3.255 1.2.3",
        "4111 1111 1111 1111 22 4111111111111111 4111-1111-1111-1111-1 5 -4111111111111111", "4111 1111 1111 1111\n5500 0000 0000 0004",
        "+1 (017) 555-7713  +1+2 345 678 90 (", None, "", "1 " * 5000, "+1 " + " " * 5000, "a@" + "b." * 5000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_data(docs)
    got = {r.doc_id: r.spans for r in found.select("doc_id", personal_data.listed("base").alias("spans")).collect()}
    assert got == {k: ",".join(plainly_found(text)) for k, text in enumerate(texts)}


def test_written_out_addresses_are_added_and_odd_rows_pass(spark):
    # Made-up addresses and numbers.
    rows = [(k, f"mail someone{k}@example.com or call +49 30 1234 5{k:03}", "a") for k in range(20)]
    rows += [(100, "contact joe (at) example (dot) com", "a"), (101, "plain prose without anything", "a"), (102, None, None)]
    found = {r.doc_id: r for r in personal_data.personal_data(odd_documents(spark, rows)).collect()}
    assert [span.value for span in found[100].added] == ["joe (at) example (dot) com"]
    assert not found[101].added and not found[101].base and not found[102].base
    assert personal_data.personal_data(odd_documents(spark).limit(0)).count() == 0


def test_em_separates_reliable_from_contradicted_votes():
    counts = [((1, 1, 1, 1), 50), ((1, 0, 1, 0), 50), ((0, -1, -1, -1), 50), ((0, 0, -1, -1), 20)]
    yes, likely, no, unlikely = personal_data.label_probabilities(counts)
    assert min(yes, likely) > 0.9 and max(no, unlikely) < 0.1


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id="menu"><ul><li><a href="#">Home</a><li>B</ul>
</div><div class="content"><h2>Title</h2><p>First <b>bold</b> text with a <a href=x>link</a>, &amp; long enough.<p>Second
  line<ul><li>one<li>two</ul></div><div class="sidebar">x y z</div><div class="comments"><p>I comment at great length, more
than the article itself, on and on</p></div><form><p>x</p></form><footer>f</footer></body></html>"""


ARTICLE = "Title\nFirst bold text with a link, & long enough.\nSecond line\none\ntwo"


@pytest.mark.parametrize(("html", "text"), [
    (PAGE, ARTICLE),
    (f"<nav>{'menu ' * 90}</nav><article><h1>Hi</h1><p>a &lt;b&gt;<p>c<!-- d --></article><p>{'other ' * 90}", "Hi\na <b>\nc"),
    ("", ""), (None, ""), ("plain", "plain"), ("<p>", ""), ("<div>" * 2000 + "deep", "deep"), ("a < b", "a < b"),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


PARAGRAPHS = [" ".join(f"word{line}x{k}" for k in range(60)) for line in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)


@pytest.mark.parametrize("html", [
    f"<body><form id=aspnetForm><div class=menu>Home</div><div><h1>Title</h1>{BODY}</div></form></body>",
    *(f"<body><div class='{name}'><div><h1>Title</h1>{BODY}</div><div class=comments><p>{'I say ' * 900}</p></div></div></body>"
      for name in ("content-sidebar-wrap", "no-sidebar", "ad-free", "elementor-widget")),
    f"<body><p class=notice>Closed today<h1>Title</h1>{BODY.replace('</p>', '')}</body>",
    f"<body><div><div><h2>Title</h2></div><div>{BODY}</div></div></body>",
    f"<body><div><h1>Title</h1><div>{BODY}</div></div><div><article><p>A teaser</p></article></div></body>",
])
def test_articles_stay_whole_whatever_wraps_them(html):
    assert page_text.main_text(html) == "\n".join(["Title", *PARAGRAPHS])


def test_page_texts_keep_every_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None)], "page_id long, url string, html string")
    found = sorted(tuple(row) for row in page_text.page_texts(pages).select("page_id", "text", "n_chars").collect())
    assert found == [(1, ARTICLE, len(ARTICLE)), (1, ARTICLE, len(ARTICLE)), (2, "", 0)]
    assert page_text.page_texts(pages.limit(0)).count() == 0


def test_licences_are_found_whatever_their_spelling(spark):
    rows = [(1, "Copyright (c) 2020 Ann\n\nMIT LICENCE\n\n" + licence_texts.MIT.replace("\n", " "), None),
            (2, f"(c) 2011 Bob\n{licence_texts.BSD_2_CLAUSE}\n", None),
            (3, "A text.\nLICENCED under the apache licence version 2.0\nMore", None), (4, licence_texts.MIT[:-30], None)]
    found = licences.licence_scan(odd_documents(spark, rows)).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (2, "BSD-2-Clause"), (3, "Apache-2.0")}
    assert licences.licence_scan(odd_documents(spark)).count() == 0


def test_full_licences_are_found_beside_other_text(spark):
    def commented(text):
        return "/*\n" + "".join(f" * {line}\n" for line in text.split("\n")) + " */\nint main() { return 0; }\n"

    regents = licence_texts.BSD_3_CLAUSE.replace("the copyright holder", "Example University").replace(
        "COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR")
    texts = {"MIT": commented(licence_texts.MIT), "ISC": f"About\n{licence_texts.ISC}\n\nMore", "BSD-3-Clause": commented(regents),
             "BSD-2-Clause": commented(licence_texts.BSD_2_CLAUSE.replace("1. ", "* ").replace("2. ", "* ")),
             "LGPL-2.1": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""}
    texts |= {name: f"Contents\n\n{licence_texts.terms(*place)}\n\nEnd" for name, *place in licence_texts.LONG_TEXTS
              if name not in texts}
    docs = spark.createDataFrame([*texts.items(), ("twice", f"{licence_texts.MIT} {licence_texts.MIT} end")],
                                 "doc_id string, text string")
    found = {(r.doc_id, r.licence, r.n_found) for r in licences.licence_scan(docs).where("scope = 'passage'").collect()}
    assert found == {(name, name, 1) for name in texts} | {("twice", "MIT", 2)}


def test_licence_notices_of_one_version_and_identifiers_are_found(spark):
    terms = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation"
    texts = {"AGPL-3.0": f"{terms} Affero General Public License {by}, either version 3 of the License, or (at your option) any "
                         "later version. More text.",
             "GPL-2.0": f"{terms} General Public License version 2 {by}.\nint x;",
             "GPL-3.0": f"{terms} General Public License {by}; version 3 of the License.",
             "MIT": "// SPDX-License-Identifier: MIT\nint x;", "LGPL-2.1": "/* SPDX-License-Identifier: LGPL-2.1-or-later */\nint x;"}
    # A notice that counts as a line of its own only, cut off where a longer one would go on.
    rows = [*texts.items(), ("short", "Some words. Licensed under the Apache License, Version 2.0")]
    found = licences.licence_scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(name, name) for name in texts} and len(found) == len(texts)


def test_no_licence_passage_has_an_opening_within(spark):
    known = licences.openings(spark)
    starts = {tuple(opening.split()) for opening, _ in known}
    texts = [licences.joined(licences.plain(licences.F.lit(text))) for _, text in licence_texts.PASSAGES]
    for text in spark.range(1).select(*texts).first():
        words = text.split()
        # An opening that begins in the last words of a passage would end it too early as well.
        assert not [k for k in range(1, len(words)) for start in starts if tuple(words[k:k + len(start)]) == start[:len(words) - k]]


def test_leaks_are_found_with_replaced_words_and_clean_texts_stay(spark):
    item = " ".join(f"token{k}" for k in range(30))
    worn = item.replace("token7 ", "other ").replace("token16 ", "more ").upper()
    rows = [(1, f"some words before {item} and after", None), (2, f"before\n{worn}", None),
            (3, " ".join(item.split()[:12]), None), (4, PROSE, None), (None, item, None), (5, None, None), (6, "", None)]
    docs = odd_documents(spark, rows)
    benchmark = spark.createDataFrame([(0, item), (1, None), (2, ""), (3, "too short")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.n_equal_words, r.first_word, r.end_word)
             for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {1: (0, 30, 3, 33), 2: (0, 28, 1, 31), None: (0, 30, 0, 30)}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0
    assert set(CLASHING) <= set(kept.columns)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([True, True, True, False]), min_size=1, max_size=40))
def test_best_stretch_has_most_equal_words(equal):
    start, stop = decontamination.best_stretch(np.array(equal))
    counts = [sum(equal[a:b]) for b in range(len(equal) + 1) for a in range(b) if 5 * sum(equal[a:b]) >= 4 * (b - a)]
    assert sum(equal[start:stop]) == max(counts, default=0) and 5 * sum(equal[start:stop]) >= 4 * (stop - start)


@pytest.mark.parametrize(("length", "replaced"), [*((10, [k]) for k in (2, 3, 5, 6, 7)), *((15, [k]) for k in (3, 10, 11)),
                                                  (40, range(4, 40, 5))])
def test_items_with_replaced_words_are_found(length, replaced):
    words = [f"token{k}" for k in range(length)]
    passages = decontamination.Passages.of([7], [" ".join(words)])
    for k in replaced:
        words[k] = f"other{k}"
    block, = text_blocks(pa.array([f"some words before {' '.join(words)} and after"]))
    (n_equal, _, _), = passages.leaks(block, np.unpackbits(passages.present).view(bool)).values()
    assert n_equal == length - len(replaced)


def test_texts_that_repeat_one_word_are_compared_in_parts(monkeypatch):
    item, text = " ".join(["again"] * 40), pa.array([None, "before " + " ".join(["again"] * 300), "a clean text of six words"])
    passages = decontamination.Passages.of([7], [item])
    block, = text_blocks(text)
    present = np.unpackbits(passages.present).view(bool)
    whole = passages.leaks(block, present)
    monkeypatch.setattr(decontamination, "MATCHES", 50)
    assert passages.leaks(block, present) == whole and {key: n for key, (n, _, _) in whole.items()} == {(1, 0): 40}
