"""From raw documents to subword pieces for training, in five restartable stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every stage's
result to the shared checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.llm.common import read_table, saved
from granary.llm.decontamination import clean_documents
from granary.llm.piece_codec import encode_documents, read_model
from granary.llm.quality import good_documents
from granary.llm.secret_scan import labelled_samples, mask_secrets, train_markov
from granary.llm.simhash import one_of_each_group


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return good_documents(spark, docs, read_table(spark, folder, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return clean_documents(spark, docs, read_table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces passwords, keys and random strings in the texts by a mark."""
    return mask_secrets(docs, train_markov(labelled_samples(docs)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts as subword pieces."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
