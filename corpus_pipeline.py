"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on everything the one before
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.llm.packing import pack_documents
from ratecast.llm.personal_data import sanitise
from ratecast.llm.quality_rules import keep_good_documents
from ratecast.llm.simhash_dedup import keep_one_of_each
from ratecast.llm.source_mixing import mixed_documents
from ratecast.llm.storage import read_table, stored
from ratecast.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base rule or the learned rules reject."""
    return keep_good_documents(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs, width=3, bits=3)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that reveal it, in the texts."""
    return sanitise(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target shares."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, plain_text=True)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is stored before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
