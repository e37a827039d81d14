"""Licences that documents state, recognised sentence by sentence.

Sentences that speak of licensing are normalised and mapped to identifiers of known
sentences; the sequence of identifiers is then matched against rules for whole licences.
Rules come in order, and sentences that one has used up are gone for the next, so that a
licence isn't taken for a shorter one with the same sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_corpus

#: What a sentence must mention to be looked at.
TOPIC = (
    r"(?i)licen[sc]e|permission|permitted|redistribut|warrant|public\W+domain|copyright\W+notice|all\W+rights\W+reserved"
    r"|creative\W+commons|\bcc\W+by\b|\bcc0\b"
)
#: Where sentences end. A line of signs alone, such as an empty one of a source comment, counts as blank. Repeats never
#: give back what they took: else each would take up the stack, and thousands of blank lines would overflow it.
SENTENCE_END = r"(?<=[.!?])\s++|\n(?:[^\p{L}\p{N}\n]*+\n)++"

#: The start of a list of licences, up to any of its names: ``licensed under X or``.
_LISTED = r"licen[sc]e(?:d under| under| identifier) (?:the )?(?:(?:(?!or |and )[^ ]+ ){1,6}(?:or|and) (?:the )?){0,8}"
_PUBLIC = {
    "agpl": "gnu affero general public", "lgpl": "gnu lesser general public", "gpl": "gnu general public",
    "mpl": "mozilla public", "epl": "eclipse public",
}


def _public(short: str, version: str, mark: str = "(?:version |v)") -> str:
    """A pattern for one version of a public licence; the version of another licence isn't taken for it."""
    others = "|".join(name for key, full in _PUBLIC.items() if key != short for name in (key, full))
    gap = rf"(?:(?! (?:{others}|apache|creative commons)\b).)*?"
    return (
        rf"{_PUBLIC[short]} licen[sc]e{gap}\b{mark}{version}"
        rf"|\b{short} ?(?:v|version )?(?:[0-9.]+ (?:or|and) (?:v|version )?)?{version}"
    )


#: Goes with any licence, so it counts only in sentences that say nothing else.
RESERVED = "reserved"

#: Known sentences: identifier and pattern. Patterns apply to lower-case words, numbers and single spaces.
#: A pattern doesn't match where a more specific one of the same family does.
SENTENCES = [
    ("agpl-3", _public("agpl", "3")),
    ("lgpl-3", _public("lgpl", "3")),
    ("lgpl-2.1", _public("lgpl", r"2\.1")),
    ("gpl-3", _public("gpl", "3")),
    ("gpl-2", _public("gpl", "2")),
    ("gpl-warranty", r"without even the implied warranty of merchantability or fitness"),
    ("gpl-copy", r"you should have received a copy of the gnu"),
    ("apache-2", r"apache licen[sc]e (?:version )?2|apache 2(?:\.0)? licen[sc]e|" + _LISTED + "apache 2"),
    ("apache-comply", r"you may not use this file except in compliance with the licen[sc]e"),
    ("apache-warranty", r"distributed under the licen[sc]e is distributed on an as is basis"),
    ("mpl-2", _public("mpl", "2", "(?:version |v)?")),
    ("epl-2", _public("epl", "2", "(?:version |v)?")),
    ("cc-by-nc-sa", r"\bcc by nc sa\b|creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd", r"\bcc by nc nd\b|creative commons attribution non ?commercial no ?deriv"),
    ("cc-by-nc", r"\bcc by nc\b(?! (?:sa|nd)\b)|creative commons attribution non ?commercial(?! share ?alike| no ?deriv)"),
    ("cc-by-sa", r"\bcc by sa\b|creative commons attribution share ?alike"),
    ("cc-by-nd", r"\bcc by nd\b|creative commons attribution no ?deriv"),
    ("cc-by", r"\bcc by\b(?! (?:nc|sa|nd)\b)|creative commons attribution(?! non ?commercial| share ?alike| no ?deriv)"),
    ("cc0", r"\bcc0\b|creative commons zero"),
    ("mit-name", r"\bmit licen[sc]e|" + _LISTED + r"mit\b"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"copyright notice and this permission notice shall be included in all copies"),
    ("mit-warranty", r"the software is provided as is without warranty of any kind"),
    ("isc-name", r"\bisc licen[sc]e|" + _LISTED + r"isc\b"),
    ("isc-grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose"),
    ("bsd-grant", r"redistribution and use in source and binary forms"),
    ("bsd-source", r"redistributions of source code must retain"),
    ("bsd-binary", r"redistributions in binary form must reproduce"),
    ("bsd-name", r"neither the name .* may be used to endorse"),
    ("bsd-warranty", r"this software is provided by .* as is"),
    ("bsd-3-name", r"\bbsd 3 clause|3 clause bsd"),
    ("bsd-2-name", r"\bbsd 2 clause|2 clause bsd"),
    ("boost", r"boost software licen[sc]e"),
    ("zlib", r"\bzlib licen[sc]e|the origin of this software must not be misrepresented|" + _LISTED + r"zlib\b"),
    ("artistic-2", r"artistic licen[sc]e (?:version )?2|\bartistic 2\.0"),
    ("eupl-1.2", r"(?:european union public licen[sc]e|\beupl)[^.]*\bv?1\.2"),
    ("ofl-1.1", r"open font licen[sc]e|\bofl 1\.1"),
    ("cddl-1", r"common development and distribution licen[sc]e|\bcddl\b"),
    ("unlicense", r"free and unencumbered software released into the public domain|" + _LISTED + r"unlicense\b"),
    (RESERVED, r"all rights reserved"),
]

#: Licences and the sentences that state them, in this order though others may come between.
RULES = [
    ("AGPL-3.0", ["agpl-3"]),
    ("LGPL-3.0", ["lgpl-3"]),
    ("LGPL-2.1", ["lgpl-2.1"]),
    ("GPL-3.0", ["gpl-3", "gpl-warranty", "gpl-copy"]),
    ("GPL-3.0", ["gpl-3"]),
    ("GPL-2.0", ["gpl-2", "gpl-warranty", "gpl-copy"]),
    ("GPL-2.0", ["gpl-2"]),
    ("Apache-2.0", ["apache-2", "apache-comply", "apache-warranty"]),
    ("Apache-2.0", ["apache-2"]),
    ("MPL-2.0", ["mpl-2"]),
    ("EPL-2.0", ["epl-2"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("CC-BY-NC-ND", ["cc-by-nc-nd"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY", ["cc-by"]),
    ("CC0-1.0", ["cc0"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("MIT", ["mit-name"]),
    ("ISC", ["isc-name", "isc-grant"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name", "bsd-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("BSL-1.0", ["boost"]),
    ("Zlib", ["zlib"]),
    ("Artistic-2.0", ["artistic-2"]),
    ("EUPL-1.2", ["eupl-1.2"]),
    ("OFL-1.1", ["ofl-1.1"]),
    ("CDDL-1.0", ["cddl-1"]),
    ("Unlicense", ["unlicense"]),
    ("Proprietary", [RESERVED]),
]


def _words(sentence: Column) -> Column:
    """A sentence as lower-case words and numbers between single spaces."""
    return F.regexp_replace(F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+|\.(?![0-9])", " "), " +", " ")


def _matches(words: Column) -> Column:
    """The identifiers of all that one sentence says, in order."""
    # Matches are ordered by their ends: names in a list of licences begin with the same words.
    found = F.array(*(
        F.struct(F.length(F.regexp_extract(words, f"^.*?(?:{pattern})", 0)).alias("end"), F.lit(name).alias("name"))
        for name, pattern in SENTENCES
    ))
    return F.transform(F.array_sort(F.filter(found, lambda x: x["end"] > 0)), lambda x: x["name"])


def _stated(names: Column) -> Column:
    """What counts of a sentence's identifiers; ``unknown`` if there are none."""
    return F.when(F.size(names) > 1, F.array_remove(names, RESERVED)).when(F.size(names) == 1, names).otherwise(F.array(F.lit("unknown")))


def _used(rule: list[str]) -> str:
    """A pattern for a rule's identifiers in a sequence such as `` a b c ``."""
    return "(.*?)".join(f" {name.replace('.', '[.]')}(?= )" for name in rule)


def with_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids``, what its licensing sentences say in order, and ``licences``.

    Sentences end at a full stop, exclamation or question mark before white space, or at a line
    without letters and digits. A sentence that names several licences counts for each of them.
    ``licences`` names each licence once, sorted. Both are empty for null and empty
    texts and for those that say nothing of licensing; all rows and columns are kept.
    """
    sentences = F.split(F.coalesce(text_column, F.lit("")), SENTENCE_END)
    words = F.transform(F.filter(sentences, lambda s: s.rlike(TOPIC)), _words)
    ids = F.flatten(F.transform(F.transform(words, _matches), _stated))
    rules = F.array(*(
        F.struct(F.lit(name).alias("name"), F.lit(_used(rule)).alias("pattern"), F.lit("".join(f"${i}" for i in range(1, len(rule)))).alias("rest"))
        for name, rule in RULES
    ))
    start = F.struct(F.concat(F.lit(" "), F.concat_ws(" ", "sentence_ids"), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state, rule):
        hit = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(hit, F.regexp_replace(state["left"], rule["pattern"], rule["rest"])).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    matched = F.array_sort(F.array_distinct(F.aggregate(rules, start, apply)["found"]))
    none = F.array().cast("array<string>")
    return docs.withColumn("sentence_ids", ids).withColumn("licences", F.when(F.size("sentence_ids") > 0, matched).otherwise(none))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every one of ``documents`` states, and the sentences that say so."""
    docs = with_licences(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "licences", "sentence_ids", F.array_contains("sentence_ids", "unknown").alias("other_terms"))
