"""Prepare a training corpus: identify, de-duplicate, decontaminate, mix and shard.

``STAGES`` lists the steps in order. Each one takes a session, the documents
that the step before it kept, and the folder with the tables. ``run`` applies
all of them and returns the sharded documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import decontamination, language_id, sharding, simhash_dedup, source_mixing
from turnstile.llm.queries import SHARDS, in_fold
from turnstile.llm.staging import read_table, store


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Columns that the stages read.
READ = ("doc_id", "text", "lang", "source")


def keep_other_columns(stage: Stage) -> Stage:
    """Carry all columns that no stage reads past the operators, under names that none of them uses.

    Where the stage adds a column, the documents' own one of that name gives way.
    """

    @wraps(stage)
    def kept(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
        aside = {name: name if name in READ else f"_own_{i}" for i, name in enumerate(documents.columns)}
        result = stage(spark, documents.select(*(F.col(f"`{n}`").alias(a) for n, a in aside.items())), base)
        added = [c for c in result.columns if c not in aside.values()]
        own = [F.col(a).alias(n) for n, a in aside.items() if n not in added]
        return result.select(*own, *added)

    return kept


@keep_other_columns
def identify_languages(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Keep documents in a known language; ``lang`` becomes the one that was found.

    Documents without any letter are in no language and go.
    """
    model = language_id.train(documents.where(~in_fold(2, 4)))
    found = language_id.identify(documents, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(documents.columns)


@keep_other_columns
def drop_near_duplicates(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_first(documents)


@keep_other_columns
def drop_benchmark_copies(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    marked = decontamination.mark_overlaps(documents, read_table(spark, base, "benchmark"))
    return marked.where(~decontamination.is_contaminated()).select(documents.columns)


@keep_other_columns
def mix_sources(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Take from each source its share of the mix; documents may be taken twice."""
    return source_mixing.take_documents(documents, source_mixing.mix_sources(documents))


@keep_other_columns
def split_into_shards(spark: SparkSession, documents: DataFrame, base: str) -> DataFrame:
    """Add ``shard``: shards near equal in bytes, with equal texts together."""
    text = F.col("text")
    group = sharding.text_group(text, F.col("doc_id"))
    sizes = documents.select(group.alias("group"), sharding.text_bytes(text).alias("size"))
    return sharding.assign_shards(documents.withColumn("group", group), sizes, SHARDS).drop("group")


STAGES = [
    ("language ID", identify_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing sources to target weights", mix_sources),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored before the next stage."""
    documents = read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        documents = store(stage(spark, documents, base), f"corpus-{number}")
    return documents
