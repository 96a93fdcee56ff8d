"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables, and returns one row per
document or query with plain columns and digests that two runs can be compared by.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.bpe import decode_texts, encode_texts
from claimflow.llm.common import digest
from claimflow.llm.decontamination import contaminated, shared_passages
from claimflow.llm.jaccard_join import similar_documents
from claimflow.llm.language import held_out, identify_languages, learn_languages
from claimflow.llm.line_dedup import delete_shared_lines
from claimflow.llm.neighbours import nearest
from claimflow.llm.perplexity import judge_quality
from claimflow.llm.phrases import collocations
from claimflow.llm.pseudo_likelihood import score_texts, train
from claimflow.llm.secrets import find_secrets
from claimflow.llm.sharding import shard_records
from claimflow.llm.simhash import near_copies
from claimflow.llm.whitening import whiten
from claimflow.sources.tables import read_table

SHARDS = 8


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that it shares with benchmark items, and whether that contaminates it."""
    shared = shared_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return shared.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        digest(F.col("item_ids")).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def rendezvous_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document among 8 equal shards, and its shard if there were 9."""
    placed = shard_records(read_table(spark, tables_dir, "documents"), [1.0] * SHARDS, [1.0] * (SHARDS + 1))
    return placed.withColumn("law", F.lit("key"))


def linked_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts and digest of the strong kinds, and every reported span."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: ~s["weak"])
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in ("assign", "access", "hex")],
        digest(written(strong)).alias("base_sha256"),
        F.array_join(written(F.col("spans")), ",").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to, as digests."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(texts, tokenizer).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_texts(encoded, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from a model that a third of the documents had no part in."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are connected by a Jaccard similarity of word shingles of 0.9 or more."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def aligned_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that earlier documents have, and which documents those are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return delete_shared_lines(docs).select("doc_id", "text", "n_deleted", "earlier")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to each one whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def trusted_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled good and not toxic, and the verdict."""
    labels = read_table(spark, tables_dir, "labels")
    return judge_quality(read_table(spark, tables_dir, "documents"), labels.filter("quality = 1 and toxic = 0"))


def masked_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of each document under a network taught with all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, train(docs))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are connected by SimHash fingerprints with at most 4 different bits."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place along the 4 components that deviate most, in standard deviations."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return collocations(read_table(spark, tables_dir, "documents"))
