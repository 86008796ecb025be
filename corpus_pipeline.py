"""From raw documents to token ids: identify languages, deduplicate, decontaminate, encode.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables. All stages but the last return documents with the
columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lustra.llm import bpe, contamination, language, lines, simhash
from lustra.llm.tables import documents, fold, save


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each document's main language to ``lang``; documents in which none is found go."""
    return language.keep_identified(docs, language.learn_languages(docs.where(fold("doc_id", 4) != 2)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that ten documents or more hold out of all of them."""
    return lines.dedup_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles are linked within three bits."""
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text, and cut its passages out of the others."""
    return contamination.remove_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, by the ranks in the folder that TOKENIZER_DIR names."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify_language", identify_language),
    ("dedup_lines", dedup_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each one's result written before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs, _ = save(stage(spark, docs, sf_dir), name)
    return docs
