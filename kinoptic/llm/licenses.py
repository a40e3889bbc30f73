"""License scanning as an exact set-similarity join (Xiao et al., 2008), using only DataFrame operations.

Each text is split into overlapping blocks. A block matches a template if its *containment*, the fraction of the
template's distinct words that it contains, reaches a threshold. The words on both sides are sorted by corpus
frequency, rarest first, and three filters then prune the candidate pairs without losing any match:

- prefix: a pair that needs ``k`` shared words must share one outside the last ``k - 1`` words of each side;
- length: the block must contain at least ``k`` words from the template vocabulary;
- position: at least ``k`` words must remain on both sides, starting from the first shared word.

Texts are read twice, to count words and to probe the index, and are never shuffled. Only blocks that contain a
word from some template's prefix are materialised.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinoptic.functions.values import pushdown_barrier
from kinoptic.llm.frames import column
from kinoptic.llm.license_notices import TEMPLATES, LicenseTemplate
from kinoptic.llm.text import ascii_lower, text_or_empty
from kinoptic.operators.joins import broadcast_if_small
from kinoptic.session import checkpoint

DEFAULT_THRESHOLD = 0.9
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FINDING_TYPE = "struct<label: string, template: int, containment: double, n_places: long, first: long, last: long>"


def split_license_words(text: Column) -> Column:
    """Split ``text`` into runs of digits, letters and non-ASCII characters, lower-casing only A to Z."""
    return F.array_remove(F.split(ascii_lower(text), _SEPARATOR_PATTERN), "")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and ``findings``, with one finding per matched template.

    A finding has the ``label``, the ``template`` index, its best ``containment``, and ``n_places``, the number of
    exact word-sequence matches. ``first`` and ``last`` are the 0-based word offsets of the first and last of those.
    Within a block, a notice is suppressed if another match covers a strict superset of its words, so an LGPL notice
    is not also reported as GPL. Phrases are never suppressed, but require an exact word-sequence match.

    A null or empty text has no words and no findings, and long texts are never truncated. Duplicate rows are
    preserved, null ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    blocks, matches = _similarity_join(docs, templates, threshold, id_col, text_col)
    block_overlaps = F.collect_list("shared").over(
        Window.partitionBy("row_no", "start")
    )
    is_subsumed = "exists(rivals, other -> size(other) > size(shared) and size(array_except(shared, other)) = 0)"
    reportable = matches.withColumn("rivals", block_overlaps).where(
        f"if(phrase, size(places) > 0, not {is_subsumed})"
    )
    by_template = reportable.groupBy("row_no", "label", "template").agg(
        F.max("containment").alias("containment"),
        F.sum(F.size("places")).alias("n_places"),
        F.min(F.array_min("places")).alias("first"),
        F.max(F.array_max("places")).alias("last"),
    )
    finding = F.struct(*by_template.columns[1:])
    by_doc = by_template.groupBy("row_no").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    findings = F.coalesce("findings", F.array().cast(f"array<{_FINDING_TYPE}>"))
    all_docs = blocks.where("is_first").join(by_doc, "row_no", "left")
    return all_docs.select(
        F.col("id").alias(id_col), "n_words", findings.alias("findings")
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every (block, template) pair whose ``containment`` is at least ``threshold``.

    Each block's ``start`` is a multiple of the longest template's length, and blocks are twice that long, so every
    notice fits entirely within some block. The other columns are the document id, the block's ``passage``, the
    ``label``, the ``template`` index, and ``places``, the offsets of exact word-sequence matches that begin in
    the block's first half. Edge cases are handled as in :func:`scan_licenses`.
    """
    _, matches = _similarity_join(docs, templates, threshold, id_col, text_col)
    passage = F.array_join("block", " ").alias("passage")
    return matches.select(
        F.col("id").alias(id_col),
        "start",
        passage,
        "label",
        "template",
        "containment",
        "places",
    )


def find_candidate_pairs(
    blocks: DataFrame, index: DataFrame, fewest_needed: int
) -> DataFrame:
    """Join ``blocks`` with sorted ``tokens`` to a prefix index, returning each (block, template) pair at most once."""
    prefix = F.expr(
        f"slice(tokens, 1, greatest(size(tokens) - {fewest_needed} + 1, 0))"
    )
    length_filter = "size(tokens) >= needed"
    position_filter = (
        "least(size(tokens) - place, size(wanted) - wanted_place) >= needed"
    )
    is_first_shared = (
        "not arrays_overlap(slice(tokens, 1, place), slice(wanted, 1, wanted_place))"
    )
    probes = blocks.select("*", F.posexplode(prefix).alias("place", "token"))
    return probes.join(index, "token").where(
        f"{length_filter} and {position_filter} and {is_first_shared}"
    )


def build_prefix_index(template_df: DataFrame) -> DataFrame:
    """Return one row per ``token`` in the prefix of each template's sorted token array, ``wanted``."""
    prefix = F.expr("slice(wanted, 1, size(wanted) - needed + 1)")
    return template_df.select("*", F.posexplode(prefix).alias("wanted_place", "token"))


def _similarity_join(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    threshold: float,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed blocks, with exactly one ``is_first`` row per text, and their verified matches."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    template_df = _build_template_table(docs.sparkSession, templates, threshold)
    length = F.size("words")
    stride, min_overlap, n_entries = template_df.agg(
        F.max(length), F.min("needed"), F.sum(length)
    ).first()
    if not min_overlap:
        raise ValueError("a scan needs templates, and every template needs a word")

    texts = docs.select(
        column(id_col).alias("id"),
        split_license_words(text_or_empty(text_col)).alias("words"),
    )
    vocabulary = _sort_words_by_frequency(texts, template_df, n_entries)
    index = checkpoint(
        build_prefix_index(
            template_df.withColumn(
                "wanted", pushdown_barrier(_encode_tokens("words", vocabulary))
            )
        )
    )
    prefix_words = [
        vocabulary[-token - 1]
        for (token,) in index.select("token").distinct().collect()
    ]
    blocks = checkpoint(_candidate_blocks(texts, prefix_words, stride))

    encoded = blocks.where("start is not null").withColumn(
        "tokens", pushdown_barrier(_encode_tokens("block", vocabulary))
    )
    pairs = find_candidate_pairs(
        encoded, broadcast_if_small(index, n_entries), min_overlap
    )
    verified = pairs.withColumn("shared", F.array_intersect("wanted", "tokens")).where(
        "size(shared) >= needed"
    )
    is_exact_match = (
        "at -> get(block, at) = words[0] and slice(block, at + 1, size(words)) = words"
    )
    return blocks, verified.selectExpr(
        *["row_no", "id", "start", "block", "label", "template", "phrase", "shared"],
        "size(shared) / size(wanted) as containment",
        f"transform(filter(sequence(0, {stride - 1}), {is_exact_match}), at -> start + at) as places",
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    """Return each template's ``words`` and the number of distinct words ``needed`` for a match."""
    templates_json = json.dumps(
        [
            template._asdict() | {"template": idx}
            for idx, template in enumerate(templates)
        ]
    )
    rows = F.from_json(
        F.lit(templates_json),
        "array<struct<template: int, label: string, phrase: boolean, text: string>>",
    )
    template_df = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rows))
        .withColumn("words", split_license_words(F.col("text")))
    )
    required_overlap = F.ceil(
        F.size(F.array_distinct("words")) * F.lit(Decimal(str(threshold)))
    )
    return template_df.withColumn("needed", required_overlap.cast("int")).drop("text")


def _sort_words_by_frequency(
    texts: DataFrame, template_df: DataFrame, n_entries: int
) -> list[str]:
    """Sort the template words by descending corpus frequency. Other words cannot contribute to a match."""
    vocabulary = template_df.select(F.explode("words").alias("word")).distinct()
    occurrences = texts.select(F.explode_outer("words").alias("word"))
    in_vocabulary = occurrences.join(
        broadcast_if_small(vocabulary, n_entries), "word", "left_semi"
    )
    counts = in_vocabulary.union(vocabulary).groupBy("word").count().collect()
    return [
        word for word, _ in sorted(counts, key=lambda row: (-row["count"], row.word))
    ]


def _encode_tokens(words_col: str, vocabulary: Sequence[str]) -> Column:
    """Encode the distinct template words in ``words_col`` as negated 1-based frequency ranks, rarest first."""
    ranked_words = F.split(F.lit(" ".join(vocabulary)), " ")
    in_vocabulary = F.filter(
        F.array_distinct(words_col), lambda word: word.isin(vocabulary)
    )
    return F.sort_array(
        F.transform(in_vocabulary, lambda word: -F.array_position(ranked_words, word))
    )


def _candidate_blocks(
    texts: DataFrame, prefix_words: Sequence[str], stride: int
) -> DataFrame:
    """Return the blocks containing any of ``prefix_words``, plus a null-block row for each text that has none."""
    positions = F.array_compact(
        F.transform("words", lambda word, pos: F.when(word.isin(prefix_words), pos))
    )
    block_starts = F.transform(
        positions,
        lambda pos: F.array(
            pos - pos % stride, F.greatest(pos - pos % stride - stride, F.lit(0))
        ),
    )
    # Explode a precomputed column so that codegen fuses it with the slice and the words are not copied per block.
    return (
        texts.withColumns(
            {
                "row_no": F.monotonically_increasing_id(),
                "starts": F.array_distinct(F.flatten(block_starts)),
            }
        )
        .select("*", F.posexplode_outer("starts").alias("number", "start"))
        .selectExpr(
            "row_no",
            "id",
            "bigint(size(words)) as n_words",
            "coalesce(number, 0) = 0 as is_first",
            "bigint(start) as start",
            f"slice(words, start + 1, {2 * stride}) as block",
        )
    )
