"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last
return documents with the input schema. Nulls, empty and very long texts, ties, duplicate rows and
empty tables are handled as documented by the stage's operator in :mod:`kinoptic.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.llm import exact_dedup, mixing, packing, quality, queries, simhash
from kinoptic.plans.outputs import open_output_version
from kinoptic.sources.parquet import write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the labels in ``sf_dir`` and filter out the documents it rejects."""
    return quality.fit_and_filter_by_quality(
        docs,
        queries.read_training_labels(spark, sf_dir),
        threshold=queries.QUALITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so its word count matches its weight (cycling through 1, 2, 3)."""
    return mixing.mix_corpus(
        docs, mixing.assign_cyclic_weights(docs), length_col="n_chars"
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a sequence of at most 2048 tokens."""
    pieces = packing.split_into_pieces(docs)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with open_output_version(spark, output_dir, "corpus-pipeline") as version_dir:
        for name, stage in STAGES:
            docs = write_and_read(stage(spark, docs, sf_dir), f"{version_dir}/{name}")
    return docs
