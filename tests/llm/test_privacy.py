"""Personal data against plain regular expressions. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sample_rows import documents
from tidelog.llm import privacy


def luhn(digits):
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def plain(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, ok)) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if ok(m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def found(spark, texts):
    rows = privacy.personal_data(documents(spark, texts)).collect()
    return {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in rows}


def test_entities_equal_plain_expressions(spark):
    rng = random.Random(3)
    parts = ["a@b.c", "@", ".", "x_y", "1.2.3.4", "255", "300", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "-", "(", ")", "é", "😀", "7", "00", "\n"]
    texts = [None, "", "a@b.c.d@e.f", "a@b.c_x@d.e", "1.2.3.4.5.6.7.8", "+1 (499) 555-0100.", "x" * 300_000 + "@", "1" * 300_000, "a@b" + ".c" * 50_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    entities = {i: [span for span in spans if span[2] != "term"] for i, spans in found(spark, texts).items()}
    long = {6: [], 7: []}
    assert entities == {i: long[i] if i in long else plain(text) for i, text in enumerate(texts)}


def story(i, rest):
    return f"Number {i * 17} {rest} tale{i} of day{i} and more{i}"


def test_words_that_reveal_an_entity_are_found_elsewhere(spark):
    near = [story(i, "said Zorblatt wrote to z@mail.example then") for i in range(6)]
    copies = ["Only here Quuxley met q@mail.example at noon"] * 30
    other = [story(i, "the man then said nothing") for i in range(10, 60)]
    texts = near + ["Zorblatt, alone; zorblatts"] + copies + other
    got = found(spark, texts)
    assert got[6] == [(0, 8, "term")]
    assert all({(s, e) for s, e, _ in plain(texts[i])} < {(s, e) for s, e, _ in got[i]} for i in range(6))
    assert all(got[i] == plain(texts[i]) for i in range(7, len(texts)))


def test_redacted_texts_and_odd_tables(spark):
    text = "Ask a@b.example or +4222222222222 now"
    docs = documents(spark, [text, None, ""]).withColumn("spans", F.lit(1)).withColumn("kind", F.lit("x"))
    docs = docs.union(docs)
    rows = privacy.personal_data(docs).collect()
    assert sorted(len(r.spans) for r in rows) == [0] * 4 + [len(plain(text))] * 2
    shown = docs.select(privacy.redacted(F.col("text"), privacy.entities(F.col("text"))).alias("text")).distinct().collect()
    assert {r.text for r in shown} == {"Ask [email] or [phone] now", None, ""}
    assert privacy.personal_data(docs.where("false")).count() == 0
