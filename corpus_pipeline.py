"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept, and the folder of the corpus tables, and returns a
DataFrame; all but the last return the columns of ``documents``.
``run`` applies them to the folder's ``documents`` table. Between two steps the
rows are written as Parquet to the cluster's shared folder, so that a lost
executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import mixing, packing, pii, simhash, toxicity
from marquee.llm.common import read_corpus
from marquee.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic."""
    return toxicity.without_toxic(docs, read_corpus(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    return simhash.keep_first_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.with_masked_text(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = read_corpus(spark, source_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
