"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the one before left, and its result is
written before the next begins.

Documents need ``doc_id, text, source``; other columns, whatever their names, are
passed on.  Null texts count as empty.  Repeated rows are one document to the
removal of near duplicates and documents of their own to the other stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelog.llm.bpe import tokenize
from tablelog.llm.near_duplicates import without_near_duplicates
from tablelog.llm.quality import good_documents
from tablelog.llm.secret_scan import redact
from tablelog.llm.source_mix import mixed_documents
from tablelog.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take text from each source by its weight; a row is a part of a text."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return tokenize(docs)


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_duplicates", drop_near_duplicates),
    ("hide_secrets", hide_secrets),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
