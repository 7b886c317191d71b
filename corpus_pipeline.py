"""Pipeline that turns a table of documents into packed training sequences.

Each stage consumes the previous stage's output. That output is materialized to the cluster's shared
storage and read back, so losing an executor never recomputes an earlier stage. A stage's input and
intermediate tables are deleted as soon as its output is written.

Every stage processes texts of any length without truncation and returns no rows for empty input.
IDs are integers and may be null or duplicated. The first three stages leave all columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from pinpost.llm import decontamination, language, near_duplicates, packing
from pinpost.llm.tokens import TextEncoder
from pinpost.queries.tables import read_raw_table
from pinpost.sources.scratch import materialize_with_cleanup


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Documents with a null language are excluded from training but
    classified like any other, as are duplicate rows.
    """
    return language.drop_rejected(docs, language.train(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Duplicate rows are reduced to one, and a null ID is kept only if its group has no other ID.
    Null and empty texts never count as duplicates and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, read_raw_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token IDs, checksum and position in a sequence.

    A null or empty text yields one chunk holding only the end token. Duplicate rows are each packed.
    """
    return packing.pack_documents(docs, TextEncoder()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_raw_table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
