"""Queries that run the operators over the ``documents``, ``labels`` and ``embeddings`` tables of a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoptic.llm import (
    exact_dedup,
    language_model,
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
)
from kinoptic.llm.license_notices import PHRASES, TEMPLATES
from kinoptic.llm.text import text_or_empty, word_count
from kinoptic.session import checkpoint
from kinoptic.sources.tables import table_path

QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7
_QUERY_EVERY, _N_NEIGHBOURS = 50, 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels; one third is held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~_label_is_held_out())


def score_language(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Score every document with an attention model and a word-count model, both trained on 6/7 of the documents."""
    is_held_out = _in_fold(2, of=7)
    docs = read_table(spark, data_dir, "documents")
    scores_df = language_model.score_documents(
        docs, ~is_held_out, tokenizer_file=tokenizer_file
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mix whose source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = checkpoint(
        docs.select("doc_id", "source", word_count(text_or_empty("text")).alias("size"))
    )
    allocated_df = mixing.allocate_budget(
        sizes_df, mixing.assign_cyclic_weights(sizes_df), F.col("size")
    )
    return allocated_df.select(
        "row.doc_id", "size", "source_size", "target", "taken", "row.source", "copies"
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy that exact deduplication retains."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest for the kinds that are always reported."""
    spans_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    scores_df = quality.score_quality(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return _to_predictions(scores_df, QUALITY_THRESHOLD)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every 50th vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % _QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, _N_NEIGHBOURS)


def pack_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file=tokenizer_file
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, even if its words are obfuscated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return _to_predictions(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, and separately locate exact matches of the three most common phrases."""
    findings_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings",
        lambda finding: finding.template.isin(*map(TEMPLATES.index, PHRASES)),
    )

    def format_labels(findings_col: str) -> Column:
        return F.array_join(F.array_distinct(F.col(findings_col).label), ",")

    return findings_df.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.aggregate(
            "base.n_places", F.lit(0).cast("long"), lambda acc, x: acc + x
        ).alias("n_base"),
        F.array_min("base.first").alias("first_word"),
        F.array_max("base.last").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        F.coalesce(F.array_max("findings.containment"), F.lit(0.0)).alias("score"),
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _label_is_held_out() -> Column:
    return _in_fold(1, of=3)


def _to_predictions(scores_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
