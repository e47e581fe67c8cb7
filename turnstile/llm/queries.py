"""The corpus operators over a folder of tables, with compact results by document.

Every function takes a session and the folder with the tables, applies one
operator to the whole table and derives the columns it returns from what the
operator found.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    decontamination,
    hidden_markov,
    language_id,
    merkle_manifest,
    minmax_dedup,
    personal_data,
    phrases,
    secret_scan,
    sharding,
    simhash_dedup,
    source_mixing,
    token_counts,
    vector_search,
)
from turnstile.llm.staging import read_table, store

SHARDS = 8
#: Every row whose id is divisible by this is a query of the vector search.
QUERY_STEP = 50
#: What masks an e-mail address, and what it looks like.
MAIL_MASK, MAIL_PATTERN = "<mail>", r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"


def in_fold(fold: int, folds: int) -> Column:
    """Whether a document is in one of several folds, by a checksum of its ``doc_id``.

    Without a ``doc_id`` it is in none.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    documents = read_table(spark, base, "documents").withColumn("held_out", in_fold(2, 4))
    model = language_id.train(documents.where("not held_out").select("doc_id", "text", "lang"))
    return language_id.identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document: shards near equal in bytes, equal texts together."""
    text = F.col("text")
    rows = read_table(spark, base, "documents").select(
        "doc_id",
        sharding.text_bytes(text).alias("size"),
        F.crc32(text).alias("text_crc32"),
        sharding.text_group(text, F.col("doc_id")).alias("group"),
    )
    rows = store(rows, "shard-sizes")
    placed = sharding.number_rows(sharding.assign_shards(rows, rows, SHARDS), "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    marked = decontamination.mark_overlaps(documents, read_table(spark, base, "benchmark"))
    return marked.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        decontamination.items_digest().alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    return source_mixing.mix_sources(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five rows of ``embeddings`` with the highest inner product for each query row."""
    vectors = vector_search.integer_vectors(read_table(spark, base, "embeddings"), "embedding")
    vectors = vectors.select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def masked_token_counts(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after e-mail addresses are masked.

    ``vocabulary`` is a rank file; by default one in the folder that
    ``TOKENIZER_DIR`` names. ``n_encoded`` says how many characters the second
    count had to encode.
    """
    ranks = token_counts.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, ranks).withColumns(
        {"edits": token_counts.replacements(F.col("text"), MAIL_PATTERN, MAIL_MASK), "tokens_before": F.col("n_tokens")}
    )
    return token_counts.apply_edits(counted, ranks).select(
        "doc_id",
        "tokens_before",
        F.col("n_tokens").alias("tokens_after"),
        F.coalesce(F.size("edits"), F.lit(0)).alias("n_edits"),
        "n_encoded",
    )


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Probability of every document under word counts and under a hidden Markov model.

    A fifth of the documents is held out from training.
    """
    documents = read_table(spark, base, "documents").select("doc_id", in_fold(1, 5).alias("held_out"), "text")
    encoded = store(hidden_markov.encode(documents), "word-symbols")
    pieces = hidden_markov.first_pieces(documents.where("not held_out"))
    model, table = hidden_markov.train(encoded, ~F.col("held_out"), pieces)
    return hidden_markov.score(encoded, model, table).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def _span_list(spans: Column, kind: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[kind], s["start"], s["end"])), ",")


def _count_kind(spans: Column, field: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s[field] == kind)).cast("long")


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger of contents."""
    versions = read_table(spark, base, "documents").select(F.col("doc_id").alias("path"), "text")
    ledger = store(secret_scan.scan_unseen(versions, spark.createDataFrame([], secret_scan.LEDGER)), "secret-ledger")
    found, kinds = F.col("found"), ("assign", "access", "hex")
    base_spans = F.filter(found, lambda s: s["rule"].isin(*kinds))
    return secret_scan.findings(versions, ledger).select(
        F.col("path").alias("doc_id"),
        *(_count_kind(found, "rule", kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_span_list(base_spans, "rule"), 256).alias("base_sha256"),
        _span_list(found, "rule").alias("spans"),
    )


def private_details(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: what the rules find, and what the trained field adds."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    examples = personal_data.label_passages(documents).collect()
    field = personal_data.train([(r["words"], r["labels"]) for r in examples])
    sure, more = F.col("rule_spans"), F.col("more_spans")
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(personal_data.KINDS) for x in (kind, i)))
    keyed = F.transform(
        F.concat(sure, more),
        lambda s: F.struct(order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return personal_data.find_personal_data(documents, field).select(
        "doc_id",
        *(_count_kind(sure, "kind", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_span_list(sure, "kind"), 256).alias("base_sha256"),
        _span_list(F.array_sort(keyed), "kind").alias("spans"),
    )


def manifest_proofs(spark: SparkSession, base: str) -> DataFrame:
    """A proof for every document under one root, tried on a copy with some altered texts.

    The copy has A-Z lower-cased in about a fifth of the texts, chosen by a
    checksum of ``doc_id``. ``verified`` is false where that changed the text.
    """
    documents = read_table(spark, base, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    rows = documents.select(
        "doc_id",
        "source",
        merkle_manifest.row_digest(*fields, F.col("text")).alias("leaf"),
        F.when(in_fold(0, 5), merkle_manifest.row_digest(*fields, lowered)).alias("altered"),
    )
    proven = merkle_manifest.build_manifest(rows, "source", ["doc_id"], "leaf")
    path = F.col("path")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        merkle_manifest.siblings_digest(path).alias("proof_sha256"),
        merkle_manifest.fold(F.coalesce("altered", "leaf"), path).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Group of every document by shared word shingles, and whether it is the one to keep."""
    return minmax_dedup.near_duplicates(read_table(spark, base, "documents"))


def common_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language in ``documents`` whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, base, "documents").select("lang", "text"))
