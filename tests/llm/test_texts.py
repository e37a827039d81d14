"""Tokens, main texts, licences and languages of single texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sample_rows import documents
from tidelog.llm import language, licences, tokens
from tidelog.llm.html import main_text, main_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "  a", "a ", "a  b\n\n c", "\n x", "it's <|endoftext|> we'll", "<|endoftext|>", "x" * 300 + " y", "日本語 テキスト", "a\x1c b",
    "The quick brown fox. " * 200, "\t\ta \tb\n",
]


def test_token_counts_are_the_library_s(spark):
    library = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r for r in tokens.token_counts(documents(spark, TEXTS), TOKENIZER, 50).collect()}
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 50)
        kept = (text or "")[: got[i].fitting_chars]
        assert len(library.encode(kept, add_special_tokens=False).ids) <= 50 and (n > 50 or kept == (text or ""))


def test_prefix_counts_need_only_the_last_unit():
    library, counter, rng = Tokenizer.from_file(TOKENIZER), tokens.PrefixCounter(TOKENIZER), random.Random(3)
    for text in filter(None, TEXTS):
        counter.learn([text])
        prefixes = counter.prefixes(text)
        for cut in rng.sample(range(len(text) + 1), min(len(text), 12)):
            assert counter.count(text, cut, prefixes) == len(library.encode(text[:cut], add_special_tokens=False).ids)


PAGE = """<html><head><title>No</title><script>var a="</p>";</script></head><body>
<div id="cookie-notice">We use cookies, as all do. Fine?</div><nav><ul><li><a href="/">Home</a></li></ul></nav>
<article><h1>Title &amp; more</h1><p><b>First paragraph,\n with  text.<br>Next line.<p>Second one; it goes on, and on.</p><ul><li>Point</li></ul>
<div class="ad">Buy this, now. It is good, really.</div></article>
<div class="comments"><p>Great article, thanks. I liked it, and more, and more.</p></div><footer>&copy; X</footer></body></html>"""


def test_main_text_is_the_article_alone(spark):
    want = "Title & more\n\nFirst paragraph, with text. Next line.\n\nSecond one; it goes on, and on.\n\nPoint"
    cut = "<article><p>Whole text, here.</p><p>Broken off te<fo"
    rows = [(1, "u", PAGE), (2, None, None), (3, "v", ""), (None, "w", "<nav>Only a menu</nav>"), (5, "x", cut), (6, "y", "a < b &lt; c")]
    got = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.text for i, r in got.items()} == {1: want, 2: "", 3: "", None: "", 5: "Whole text, here.\n\nBroken off te", 6: "a < b < c"}
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_pages_without_article_element():
    page = "<body><div class=menu><a href=a>A</a> <a href=b>B</a></div><div class=text><h2>T</h2><p>Long text, with marks; yes.</p><p>x</p></div></body>"
    assert main_text(page) == "T\n\nLong text, with marks; yes.\n\nx"


@pytest.mark.parametrize("start, end", [
    ("<form id=aspnetForm>", "</form>"), ("<div class='layout has-sidebar'>", "</div>"), ("<form><div class=nav-page>", "</div></form>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_elements_around_the_whole_page_are_no_boilerplate(start, end, tag):
    text = "Long text, with marks; yes. " * 10
    page = (f"<body>{start}<nav><a href=a>A</a></nav><{tag}><h1>T</h1><p>{text}</p><p>{text}</p></{tag}><div class=sidebar><p>Other, more.</p></div>"
            f"<div class=comments><p>{text}</p></div>{end}<footer>F</footer></body>")
    assert main_text(page) == f"T\n\n{text.strip()}\n\n{text.strip()}"


def test_long_comments_are_no_article():
    comments = "<div class=comments><article class=comment><p>I liked it, and more, and more.</p></article></div>" * 90
    assert main_text(f"<body><article><p>Short text, here.</p></article>{comments}</body>") == "Short text, here."


def test_short_sections_belong_to_the_article():
    long, short = ("A sentence, of some words. " * 23).strip(), ("A sentence, of some words. " * 8).strip()
    page = f"<body><div id=text><section id=a>{f'<p>{long}</p>' * 3}</section><section id=b><h2>B</h2>{f'<p>{short}</p>' * 2}</section></div></body>"
    assert main_text(page) == "\n\n".join([long] * 3 + ["B"] + [short] * 2)


# Licence texts shortened for the test.
LICENCES = [
    ("MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a\ncopy. The above copyright notice and this permission notice"
     " shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.", ["MIT"]),
    ("Redistribution and use in source and binary forms are permitted. Redistributions of source code must retain this. Redistributions in"
     " binary form must reproduce it. Neither the name of Z may be used to endorse w without permission. This software is provided by A as is, without warranty.",
     ["BSD-3-Clause"]),
    ("Text. Licensed under CC BY-NC 4.0. More. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC"]),
    ("You need permission slips.", []), (None, []), ("", []), ("Nothing here.", []),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
    ("SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-only", ["Apache-2.0", "GPL-2.0"]),
    ("Text under CC BY-SA 4.0. Code: SPDX-License-Identifier: ISC", ["CC-BY-SA", "ISC"]),
    ("He submitted his identifier. Warranty void.", []),
    ("Licensed under Apache License, Version 2.0 or the MIT license", ["Apache-2.0", "MIT"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("Under the GNU General Public License or the Apache License, Version 2.0, or CC BY-NC-SA 4.0", ["Apache-2.0", "CC-BY-NC-SA"]),
    ("Licensed under the GNU General Public License, version 2 or version 3, all rights reserved", ["GPL-2.0", "GPL-3.0"]),
    ("/*\n * Permission is hereby granted, free of charge, to any person obtaining\n * a copy, subject to the following conditions:\n *\n"
     " * The above copyright notice and this permission notice shall be included in\n * all copies.\n *\n"
     " * THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.\n */", ["MIT"]),
    ("// Redistribution and use in source and binary forms are permitted provided that:\n//\n//  * Redistributions of source code must retain\n"
     "//    this.\n//  * Redistributions in binary form must reproduce it.\n//\n// THIS SOFTWARE IS PROVIDED BY A \"AS IS\", without warranty.",
     ["BSD-2-Clause"]),
    ("Licensed under the Boost Software License. Fonts: SIL Open Font License 1.1. Docs under the zlib license.", ["BSL-1.0", "OFL-1.1", "Zlib"]),
    ("Under the Artistic License 2.0, the European Union Public Licence v1.2 or the CDDL license", ["Artistic-2.0", "CDDL-1.0", "EUPL-1.2"]),
    ("MIT License" + "\n" * 60_000 + "end", ["MIT"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy. " + "Ask for permission. " * 100_000, []),
    ("GNU General Public License " + "word " * 50_000 + "version 2", ["GPL-2.0"]),
]


def test_licences_by_their_sentences(spark):
    docs = documents(spark, [t for t, _ in LICENCES]).withColumn("licences", F.lit("other column"))
    got = licences.with_licences(docs).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [want for _, want in LICENCES]
    assert got[3].sentence_ids == ["unknown"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words in two made-up languages, with a few odd texts."""
    rng, syllables = random.Random(4), {"en": ["th", "er", "on", "an"], "fr": ["eau", "ille", "é", "que"]}
    texts = [" ".join("".join(rng.choices(syllables[("en", "fr")[i % 2]], k=3)) for _ in range(30)) for i in range(300)]
    odd = [None, "", "123 !?", "x"]
    return documents(spark, texts + odd, langs=("en", "fr")).withColumn("score", F.lit("other column"))


def test_languages_of_held_out_documents(corpus):
    model = language.train(corpus.where(~language.held_out()), sample=100)
    got = language.identify(corpus.withColumn("held", language.held_out()), model).collect()
    held = [r for r in got if r.held and r.doc_id < 300]
    assert len(got) == 304 and len(held) > 30
    assert sum(r.lang == r.lang_pred for r in held) >= 0.95 * len(held)
    assert {(r.lang_pred, r.score) for r in got if 300 <= r.doc_id < 303} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)


def test_copies_of_one_text_leave_room_for_others(spark, monkeypatch):
    # Invented words; nearly all rows of each language are copies of one text.
    texts = [f"{('th', 'eau')[i % 2]}{'abcdefghij'[i // 2 % 10]} {'klmnopqrst'[i // 20]}" for i in range(200)] + ["thon", "eaux"] * 3000
    learnt = []
    monkeypatch.setattr(language, "fit", lambda languages, idf, rows: learnt.extend(r[0] for r in rows))
    language.train(documents(spark, texts, langs=("en", "fr")), sample=100)
    assert sorted(learnt) == ["en"] * 50 + ["fr"] * 50


def test_nothing_to_learn_from(corpus):
    model = language.train(corpus.where("false"))
    assert {r.lang_pred for r in language.identify(corpus.limit(3), model).collect()} == {"und"}
