"""Test license scanning against a brute-force comparison of all block-template pairs. All text is synthetic."""

import math
import random
import re
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from kinoptic.llm.license_notices import PHRASES, TEMPLATES, LicenseTemplate
from kinoptic.llm.licenses import (
    find_candidate_pairs,
    find_matching_blocks,
    build_prefix_index,
    scan_licenses,
)
from kinoptic.llm.queries import find_licenses
from tests.llm.corpus import (
    sort_rows,
    lowered,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def find_phrase_positions(phrase, words):
    return [
        pos for pos in range(len(words)) if words[pos : pos + len(phrase)] == phrase
    ]


def brute_force_matches(rows, templates, threshold):
    tokenized_templates = [split_words(template.text) for template in templates]
    stride = max(map(len, tokenized_templates))
    for doc_id, text in rows:
        words = split_words(text)
        for start in range(0, len(words), stride):
            for template_id, template_words in enumerate(tokenized_templates):
                n_shared = len({*template_words} & {*words[start : start + 2 * stride]})
                n_distinct = len({*template_words})
                if n_shared >= math.ceil(Fraction(str(threshold)) * n_distinct):
                    positions = [
                        pos
                        for pos in find_phrase_positions(template_words, words)
                        if start <= pos < start + stride
                    ]
                    yield doc_id, start, template_id, n_shared / n_distinct, positions


def create_docs_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]

    def random_text(n_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (rank + 2) for rank in range(40)], k=n_words)
        )

    templates = [
        LicenseTemplate(f"l{i}", random_text(rng.randint(1, 12))) for i in range(15)
    ]
    rows = [(doc_id, random_text(rng.randint(0, 90))) for doc_id in range(60)]
    matches_df = find_matching_blocks(
        create_docs_df(spark, rows), templates, threshold=threshold
    )
    expected = sort_rows(brute_force_matches(rows, templates, threshold))
    assert (
        expected
        and sort_rows(matches_df.drop("passage", "label").collect()) == expected
    )


def test_prefix_length_and_positional_filters_prune_pairs(spark):
    template_df = spark.createDataFrame(
        [([1, 2, 6, 7, 8], 4)], "wanted array<int>, needed int"
    )
    blocks = {
        "shares the whole prefix": [1, 2, 6, 7],
        "shares only frequent words": [5, 6, 7, 8],
        "too short": [1, 2, 6],
        "too little left after the first shared word": [-1, 0, 2, 6, 7],
        "left for the verification": [2, 3, 4, 5],
    }
    blocks_df = spark.createDataFrame(blocks.items(), "name string, tokens array<int>")
    pairs_df = find_candidate_pairs(
        blocks_df, build_prefix_index(template_df), fewest_needed=1
    )
    assert sorted(row.name for row in pairs_df.collect()) == [
        "left for the verification",
        "shares the whole prefix",
    ]


def test_classifies_notices_despite_line_wrapping_and_small_edits(spark):
    expected_labels = {
        " * Permission is hereby granted, free of\n * charge, to anyone obtaining a copy of this\n"
        " * software and associated documentation files, to any extent": ["mit"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl-3"
        ],
        "under the terms of the GNU Lesser General Public License as published; either version 3": [
            "lgpl-3"
        ],
        "Text mit Bild. Licensed under the Apache License, Version 2.0.": ["apache-2"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 License. ALL RIGHTS RESERVED": [
            "cc-by-sa",
            "proprietary",
        ],
        "the license of mit is under review, and rights are reserved for all": [],
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 37)} {text} {generate_text(doc_id, 50)}")
        for doc_id, text in enumerate(expected_labels)
    ]
    results = sorted(scan_licenses(create_docs_df(spark, rows)).collect())
    assert [[finding.label for finding in row.findings] for row in results] == list(
        expected_labels.values()
    )
    assert 0.9 <= results[0].findings[0].containment < 1


def test_phrase_spanning_block_boundary_is_counted_once(spark):
    text = (
        " ".join("x " * gap + "CC-BY-NC" for gap in range(70)) + " cc by nc" * 150_000
    )
    [row] = scan_licenses(create_docs_df(spark, [(1, text)])).collect()
    positions = find_phrase_positions(["cc", "by", "nc"], split_words(text))
    assert [finding[3:] for finding in row.findings] == [
        (150_070, positions[0], positions[-1])
    ]


def test_returns_one_row_per_edge_case_document_without_python_udfs(spark, odd_docs):
    licensed_df = odd_docs.selectExpr(
        "concat(text, '\\nunder the MIT license') as text", "* except (text)"
    )
    scanned_df = scan_licenses(licensed_df)
    expected = [
        (
            (doc_id, 0, [])
            if text is None
            else (doc_id, len(split_words(text)) + 4, [len(split_words(text))])
        )
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(
        scanned_df.select("doc_id", "n_words", "findings.first").collect()
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows_and_empty_templates_raise(no_docs):
    assert scan_licenses(no_docs).collect() == []
    for templates in ([], [*TEMPLATES, LicenseTemplate("blank", " - ")]):
        with pytest.raises(ValueError, match="needs a word"):
            scan_licenses(no_docs, templates)


def test_query_finds_all_occurrences_of_common_phrases(spark, data_dir):
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        words = split_words(row["text"])
        matches = [
            (pos, phrase.label)
            for phrase in PHRASES
            for pos in find_phrase_positions(split_words(phrase.text), words)
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        expected.append((row["doc_id"], len(words), len(matches), first, last, labels))
    rows = find_licenses(spark, data_dir).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
    assert {row.labels for row in rows} == {
        "",
        "mit",
        "apache-2",
        "cc-by-nc",
        "gpl-3",
        "proprietary",
    }
