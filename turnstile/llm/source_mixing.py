"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order. A document's
virtual finish time is the number of words its source has sent up to its end,
divided by the source's target. All queues then share one clock, and when it
reaches 1 each source has sent exactly its target, so the whole budget is
spent there. What finishes by then is taken; a document still being sent is
taken in part. A source that may repeat queues its documents again behind the
first pass.

Only columns are used: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.running import running_total
from turnstile.llm.staging import store

#: Weights by position of the source in code point order, repeating; null is last.
WEIGHTS = (5, 2, 1)
#: Words in the mix as a share of all words.
SHARE = 1.5
#: How often a source, and so a document, may be used.
REPEATS = 2


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Per source its ``rank``, ``source_size`` and ``target`` in words.

    The budget is dealt by weight, but a source gets at most ``repeats`` times
    its size, and the others share what it leaves. With sources ordered by
    limit over weight, those before some point are at their limits and the
    rest get one common level times their weight. The windows run over one row
    per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "rank")
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    spent = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("level", (F.col("budget") - spent) / open_weight)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("rank", "source", "source_size", "target")
    )


def mix_sources(documents: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """One row per row of ``documents``, in the order in which the mix sends them.

    Reads ``doc_id``, ``source`` and ``text``. Returns ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, with repeats),
    ``copies`` (whole documents: ``taken`` over ``size``, rounded) and
    ``finish`` (virtual finish time of the first pass; null where the source
    has no words). The order within a source comes from a hash of ``doc_id``,
    so reruns agree. Texts without words are never taken.
    """
    sizes = store(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, share, repeats)
    known = targets.withColumnRenamed("source", "_source")
    queued = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    queued = running_total(queued, "rank", F.xxhash64("doc_id"), F.col("size"), "before")
    sent = F.round("target").cast("long")
    passes = [
        F.greatest(F.lit(0).cast("long"), F.least("size", sent - F.col("source_size") * n - F.col("before")))
        for n in range(repeats)
    ]
    taken = passes[0]
    for words in passes[1:]:
        taken = taken + words
    return (
        queued.withColumn("taken", taken)
        .withColumn("copies", F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int"))
        .withColumn("finish", F.try_divide((F.col("before") + F.col("size")).cast("double"), "target"))
        .drop("rank", "before")
        .orderBy("finish", "doc_id")
    )


def take_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents of the mix as rows, each as often as its ``copies`` say.

    Rows that repeat a ``doc_id``, or have none, share one decision.
    """
    copies = mixed.where("copies > 0").groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    return (
        documents.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(documents.columns)
    )
