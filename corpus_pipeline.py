"""Cleans a corpus for training in stages, each of which reads what the one before it kept.

1.  Texts in no known language go.
2.  Passages that an earlier document has too go, and with them documents that were nothing else.
3.  Of documents that are alike, the first one stays.
4.  Documents contaminated with benchmark items go.
5.  What is left is encoded for a tokenizer and decoded again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.bpe import decode_texts, encode_texts
from claimflow.llm.decontamination import contaminated, shared_passages
from claimflow.llm.jaccard_join import similar_documents
from claimflow.llm.language import UNKNOWN, identify_languages, learn_languages
from claimflow.llm.line_dedup import delete_shared_lines
from claimflow.session import stored
from claimflow.sources.tables import read_table

#: Near copies share this many percent of their shingles, each of so many words.
SHINGLE_WORDS = 5
ALIKE = 80


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``found``."""
    return docs.join(stored(found.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with text in a language that the labelled documents have."""
    languages = identify_languages(docs, learn_languages(read_table(spark, tables_dir, "documents")))
    return _without(docs, languages.filter(F.col("lang_pred") == UNKNOWN))


def first_copies_of_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have, as far as anything is left of them."""
    cleaned = delete_shared_lines(docs).filter("n_deleted = 0 or text <> ''")
    return cleaned.withColumn("n_chars", F.when(F.col("n_deleted") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly the same word shingles, the one with the least id."""
    return _without(docs, similar_documents(docs, words=SHINGLE_WORDS, alike=ALIKE).filter("component_id <> doc_id"))


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    return _without(docs, shared_passages(docs, read_table(spark, tables_dir, "benchmark")).filter(contaminated()))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids and the text they decode to."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokens = encode_texts(docs.select("doc_id", "lang", "source", "text"), tokenizer).drop("text").withColumn("tokens", F.col("ids"))
    return decode_texts(tokens, tokenizer, text="text").select("doc_id", "lang", "source", "text", "n_tokens", "tokens")


STAGES = [
    ("languages", known_languages),
    ("lines", first_copies_of_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", uncontaminated),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables_dir)
