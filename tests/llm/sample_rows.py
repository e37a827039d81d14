"""Building small tables for the corpus operators."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=("a", "b"), langs=("en",)):
    """One document per text, numbered from 0; the table has every column of ``documents``."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
