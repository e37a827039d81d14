"""From raw documents to training shards: five stages, each written before the next reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.partitionBy("shard").parquet("/data/shards")
"""

from __future__ import annotations

import uuid
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import decontaminate, language, mixing, sharding, simhash
from tidelog.llm.tables import read_corpus
from tidelog.operators.joins import small, saved
from tidelog.session import checkpoint_root

#: Documents whose likeliest language is less likely than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5


#: Columns of ``documents`` that the stages work on.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apart(stage):
    """``stage``, applied while all further columns of the documents have names that it doesn't use.

    They come back unchanged. Where the stage adds a column of the same name, the caller's is
    called ``original_`` and its name.
    """

    @wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        found = stage(spark, docs.withColumnsRenamed({c: f"further column {i}" for i, c in enumerate(others)}), folder)
        taken = set(found.columns)
        return found.withColumnsRenamed({f"further column {i}": f"original_{c}" if c in taken else c for i, c in enumerate(others)})

    return run_apart


@apart
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a recognisable language, told by a model of the documents themselves."""
    model = language.train(docs.where(~language.held_out()))
    found = language.identify(docs, model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def text_key() -> list[Column]:
    """What tells documents apart: their id, which may be null or repeated, and their text."""
    return [F.col("doc_id").alias("key_id"), F.xxhash64("text").alias("key_hash")]


def with_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to a saved table of distinct keys."""
    same = F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.xxhash64("text") == F.col("key_hash"))
    return docs.join(small(keys), same, how)


@apart
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id."""
    # Texts of one id can be in different groups. Null ids come last.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *text_key())
    found = saved(simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_column="key"))
    extra = saved(found.where("key <> component_id").select("key.key_id", "key.key_hash").distinct())
    first = found.where("key = component_id").select("key.key_id", "key.key_hash")
    repeated = saved(first.groupBy("key_id", "key_hash").count().where("count > 1").drop("count"))
    kept = with_key(docs, extra, "left_anti")
    if repeated.isEmpty():
        return kept
    once = with_key(kept, repeated, "inner").dropDuplicates(["key_id", "key_hash"]).select(*docs.columns)
    return with_key(kept, repeated, "left_anti").unionByName(once)


@apart
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark items make up less than a twentieth."""
    found = decontaminate.contamination(docs, read_corpus(spark, folder, "benchmark"))
    dirty = found.where(decontaminate.is_contaminated()).select(F.col("doc_id").alias("key_id"), F.col("text_hash").alias("key_hash"))
    return with_key(docs, saved(dirty.distinct()), "left_anti")


@apart
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix by source: a document appears once for each time that the mix takes it."""
    mixed = mixing.mix(docs, mixing.text_quality()).where("epochs > 0")
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), "epochs"))).select(*docs.columns)


@apart
def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed documents with their shard, size and checksum."""
    return sharding.with_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``; each result is kept in the shared checkpoint folder.

    Documents may have any further columns (see :func:`apart`). An empty table gives an empty result.
    """
    docs = read_corpus(spark, folder, "documents")
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
