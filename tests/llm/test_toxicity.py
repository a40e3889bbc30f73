"""The insults and their obfuscations in this file are synthetic test data."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinoptic.llm import deobfuscation, queries, toxicity
from kinoptic.llm.deobfuscation import (
    CharacterModel,
    _Lattice,
    count_ngrams,
    fit_character_model,
)
from kinoptic.llm.spacing import SPURIOUS_SPACE_COST, find_word_continuations
from kinoptic.llm.text import RaggedArray, lengths_to_offsets
from kinoptic.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import make_edge_case_rows, generate_text

INSULTS = ["idiot", "stupid", "loser", "worthless", "scum"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "IDIOOOOT!!!": "idiot",
    "i.d.i.o.t.": "idiot",
    "ka s t u p i d, lo": "ka stupid lo",
    "w_o_r_t_h_l_e_s_s": "worthless",
    "st*pid": "stupid",
    "ka stu pid id iot w0r th less": "ka stupid idiot worthless",
    "1053r": "loser",
    "lo​s-er": "loser",
    "w0rthle$$$$": "worthless",
    "$сuｍ": "scum",
    "ìdiot": "idiot",
    "Kalo, mine/suta###": "kalo mine suta",
    "": "",
}


def generate_toxic_text(seed):
    return " ".join(
        [
            generate_text(seed, 30),
            *random.Random(seed).sample(INSULTS, 2),
            generate_text(-seed, 30),
        ]
    )


TEXTS = [
    generate_toxic_text(doc_id) if doc_id % 5 == 0 else generate_text(doc_id, 60)
    for doc_id in range(400)
]
CHARACTER_MODEL = CharacterModel.from_counts(count_ngrams(pa.array(TEXTS)))


def test_restores_obfuscated_text_and_preserves_plain_words():
    assert CHARACTER_MODEL.restore(pa.array(OBFUSCATIONS)).to_pylist() == list(
        OBFUSCATIONS.values()
    )
    plain = generate_text(999, 500)
    assert CHARACTER_MODEL.restore(pa.array([plain]))[0].as_py().split() == [
        word.strip(".,") for word in plain.split()
    ]


def test_character_model_probabilities_sum_to_one_per_state():
    np.testing.assert_allclose(
        np.exp(-CHARACTER_MODEL.costs).reshape(-1, 40).sum(axis=1), 1, rtol=1e-5
    )


def enumerate_decodings(word):
    """Return the minimum cost of each decoding of a word by enumerating every path through its lattice."""
    lattice = _Lattice(np.array([ord(symbol) for symbol in word + "\n"]))
    costs = {}
    for arcs in itertools.product(
        *[
            range(first, first + n)
            for first, n in zip(lattice.first_arcs, lattice.n_arcs)
        ]
    ):
        state, cost = 0, lattice.costs[list(arcs)].sum()
        for symbol in lattice.symbols[list(arcs)]:
            if symbol > 0 or symbol == 0 < state:
                cost += CHARACTER_MODEL.costs[state * 40 + symbol]
                state = (state * 40 + symbol) % 40**3 if symbol else 0
        decoding = " ".join(
            "".join(
                chr(output) for output in lattice.outputs[list(arcs)] if output
            ).split()
        )
        costs[decoding] = min(cost, costs.get(decoding, np.inf))
    return costs


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ldost10$-*", min_size=1, max_size=6), min_size=1, max_size=3))
def test_viterbi_finds_minimum_cost_path(words):
    for word, restored in zip(
        words, CHARACTER_MODEL.restore(pa.array(words)).to_pylist()
    ):
        costs = enumerate_decodings(word)
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-3)


def test_deobfuscation_is_independent_of_position_in_long_token(monkeypatch):
    padded = [
        "-" * n + word
        for n in (*range(120, 130), 1000)
        for word in ("1d10t", "5tup1d", "l053r")
    ]
    assert (
        CHARACTER_MODEL.restore(pa.array(padded)).to_pylist()
        == ["idiot", "stupid", "loser"] * 11
    )
    noise = pa.array(
        ["".join(random.Random(seed).choices("ldot10$-*", k=1000)) for seed in range(3)]
    )
    restored = CHARACTER_MODEL.restore(noise)
    monkeypatch.setattr(deobfuscation, "_LEG_STEPS", 5)
    assert CHARACTER_MODEL.restore(noise) == restored


def test_space_removal_matches_brute_force_optimum():
    def compute_cost(tokens, drop_mask):
        symbols = [
            symbol
            for token, drop_space in zip(tokens, drop_mask)
            for symbol in [0] * (not drop_space) + token
        ][1:] + [0]
        state = 0
        total = SPURIOUS_SPACE_COST * sum(drop_mask)
        for symbol in symbols:
            total += costs[state * 40 + symbol]
            state = (state * 40 + symbol) % 40**3 if symbol else 0
        return total

    rng = np.random.default_rng(0)
    costs = rng.uniform(0, 14, 40**4).astype(np.float32)
    vocabulary = [
        rng.integers(1, 40, length).tolist() for length in (1, 1, 1, 1, 2, 2, 3, 5)
    ]
    letters = RaggedArray(
        np.concatenate(vocabulary), lengths_to_offsets(list(map(len, vocabulary)))
    )
    texts = rng.integers(len(vocabulary), size=(60, 7))
    drop_masks = find_word_continuations(
        RaggedArray(texts.ravel(), lengths_to_offsets([7, 0] * 60)), letters, costs
    ).reshape(texts.shape)
    for text, drop_mask in zip(texts, drop_masks):
        tokens = [vocabulary[word_id] for word_id in text]
        min_cost = min(
            compute_cost(tokens, (False, *rest))
            for rest in itertools.product([False, True], repeat=6)
        )
        assert not drop_mask[0] and compute_cost(tokens, drop_mask) == pytest.approx(
            min_cost, abs=1e-3
        )


def test_detects_obfuscated_insults_when_trained_on_plain_text(spark):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string").coalesce(
        2
    )
    model = fit_toxicity(
        docs,
        docs.selectExpr("doc_id", "int(doc_id % 5 = 0) as toxic"),
        most_examples=300,
    )
    np.testing.assert_allclose(model.characters.costs, CHARACTER_MODEL.costs)
    long_text = generate_text(1, 30_000)
    texts = [
        f"{long_text} 5tup1d l o s e r",
        "w0rthle$$ 1d10t",
        long_text,
        "",
        "ka 1000 lo-mi $5",
        "stu pid id iot",
    ]
    assert (model(pa.array(texts)) >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]


def fit_with_toxic_texts(spark, toxic_texts):
    """Fit a toxicity model on ``TEXTS`` plus the given toxic texts."""
    labelled = [(text, int(index % 5 == 0)) for index, text in enumerate(TEXTS)] + [
        (text, 1) for text in toxic_texts
    ]
    texts, labels = zip(*labelled)
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts, "toxic": labels})
    ).coalesce(2)
    return fit_toxicity(docs, docs)


def rare_words(n_words):
    """Return four-letter words that are not in ``TEXTS``. Each yields two terms: the word and its prefix."""
    return [
        "".join(letters)
        for letters in itertools.islice(
            itertools.permutations("bcdfghjkmnpqrstvwxz", 4), n_words
        )
    ]


def test_all_terms_of_long_toxic_text_get_equal_weight(spark):
    words = rare_words(100)
    model = fit_with_toxic_texts(spark, [" ".join(words), " ".join(reversed(words))])
    scores = model(pa.array(words))
    assert set(words) <= set(model.terms.to_pylist()) and scores == pytest.approx(
        scores[0]
    )


def test_duplicates_of_long_toxic_text_do_not_make_benign_words_toxic(spark):
    words = rare_words(300)
    text = " ".join([*words, "stupid idiot"])
    baseline_model, duplicates_model = (
        fit_with_toxic_texts(spark, [text] * n_copies) for n_copies in (1, 1000)
    )
    texts = pa.array([" ".join(words[-20:]), text])
    assert (duplicates_model(texts) >= 0.7).tolist() == [False, True]
    assert (
        duplicates_model.terms == baseline_model.terms
        and duplicates_model.weights == pytest.approx(baseline_model.weights)
    )


@pytest.mark.parametrize("n_copies", [8, 1000])
def test_near_duplicates_of_long_toxic_text_do_not_make_benign_words_toxic(
    spark, n_copies
):
    words = rare_words(300)
    text = " ".join([*words, "stupid idiot"])
    model = fit_with_toxic_texts(
        spark, [f"{text} {generate_text(seed, 3)}" for seed in range(n_copies)]
    )
    assert (model(pa.array([" ".join(words[-20:]), text])) >= 0.7).tolist() == [
        False,
        True,
    ]


def test_noisy_or_fit_matches_reference_expectation_maximisation(spark):
    rng = np.random.default_rng(2)
    term_counts = rng.integers(4, size=(60, 8)) * (rng.random((60, 8)) < 0.2)
    clean_counts = rng.uniform(1, 9, 8)
    prior = np.full(8, 0.1)
    rows = [
        (np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in term_counts
    ]
    fitted = toxicity._fit_noisy_or(
        spark.createDataFrame(rows, "terms array<int>, uses array<int>"),
        clean_counts,
        prior,
        500,
    )
    term_counts, weights = np.column_stack([term_counts, np.ones(60)]), np.full(9, 0.1)
    for _ in range(5000):
        responsibilities = weights * (
            term_counts.T @ (1 / -np.expm1(-term_counts @ weights))
        )
        weights = (responsibilities + [*prior, 0]) / (
            term_counts.sum(axis=0) + [*clean_counts, 441]
        )
    np.testing.assert_allclose(np.append(*fitted), weights, rtol=0.01)


def test_learns_rare_insult_despite_70k_higher_ranked_candidates(spark):
    distractor_texts = [" ".join([*rare_words(35_000), insult]) for insult in INSULTS]
    model = fit_with_toxic_texts(
        spark, [*distractor_texts, "ka nitwit", "lo nitwit", "mi nitwit"]
    )
    insult_score, benign_score = model(pa.array(["nitwit", "ka lo mi"]))
    assert "nitwit" in model.terms.to_pylist() and insult_score >= 0.7 > benign_score


def test_distributed_fit_matches_single_task_fit(spark, monkeypatch):
    # Limit the iterations: the fits agree after each one, and the distributed fit runs a Spark job per iteration.
    monkeypatch.setattr(toxicity, "_ITERATIONS", 4)
    rng = np.random.default_rng(1)
    rows = [
        (rng.permutation(200)[:n].tolist(), rng.integers(1, 4, n).tolist())
        for n in range(0, 200, 5)
    ]
    hits_df = spark.createDataFrame(
        rows, "terms array<int>, uses array<int>"
    ).repartition(3)
    fit_args = rng.uniform(1, 5, 200), rng.uniform(0, 0.01, 200), 500
    weights, background = toxicity._fit_noisy_or(hits_df, *fit_args)
    monkeypatch.setattr(toxicity, "_HITS_PER_TASK", 100)
    assert np.append(*toxicity._fit_noisy_or(hits_df, *fit_args)) == pytest.approx(
        [*weights, background], rel=1e-9
    )


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labelled_df = queries.classify_toxicity(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        labelled_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[0] <= 0.02 and flag_rates[1] >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    scored_df = queries.classify_toxicity(spark, tiny_dir)
    labelled_df = scored_df.join(
        queries.read_table(spark, tiny_dir, "labels"), "doc_id"
    )
    labelled_df.selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) as toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{tiny_dir}/documents.parquet")
    rerun_scores = dict(
        queries.classify_toxicity(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert rerun_scores == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect())
    )


def test_scores_edge_case_rows_preserving_other_columns(spark, odd_docs):
    labels = [
        (1, 1),
        (7, 1),
        (20, 1),
        (2, 0),
        (3, 0),
        (23, 0),
        (24, 0),
        (3, 0),
        (None, 1),
        (4, None),
    ]
    model = fit_toxicity(
        odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    rows = score_toxicity(odd_docs, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in rows
    )
    assert (
        scores[20] == scores[21] == scores[22] == min(scores.values())
        and scores[3] == scores[28]
    )


def test_scores_are_zero_without_training_data(spark, odd_docs, no_docs):
    model = fit_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {row.score for row in score_toxicity(odd_docs, model).collect()} == {0}
    assert score_toxicity(no_docs, model).collect() == []
    assert np.ptp(fit_character_model(no_docs).costs) < 1e-6
