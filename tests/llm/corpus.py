"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Possible input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row row_no key draw size score label digest bits block count root fingerprint spans statistics "
    "training length offset limit identity ids weight part"
).split()
_SYLLABLES = "ka lo mi ne su ta ri vo pe du an er".split()


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([".", ",", ".\n", *[""] * 20]) for word in words)


def make_edge_case_rows():
    """Return rows with nulls in every column, empty, blank and very long texts, and duplicate texts, rows and IDs."""
    regular_rows = [
        (doc_id, generate_text(doc_id, 20 + 7 * doc_id), "en", f"src{doc_id % 3}")
        for doc_id in range(12)
    ]
    edge_case_rows = [
        (20, None, None, None),
        (21, "", "en", "src0"),
        (22, " \t\r\n\x0b\x0c", "en", ""),
        (23, generate_text(23, 70_000), "en", "src1"),
        (24, "x" * 30_000, "en", None),
        (25, "ÉCOLE İi ΟΔΟΣ  a b \x1f \x00 😀 é it's <|endoftext|>", "fr", "Ünï"),
        (26, "École İI ΟΔΟΣ  A B \x1f \x00 😀 É IT'S <|endoftext|>", "fr", "😀"),
        (27, "école İi ΟΔΟΣ  a b \x1f \x00 😀 é it's <|endoftext|>", "fr", "￮"),
        (28, regular_rows[3][1].upper(), "en", "src2"),
        (-29, "two words", "en", "src2"),
        (5, "another text under a used id", "en", "src2"),
        (None, regular_rows[4][1], "en", "src0"),
        (None, "a text without any id", "en", "src0"),
    ]
    return [
        (*row, row[1] and len(row[1]) or None)
        for row in [*regular_rows, *edge_case_rows, regular_rows[7], regular_rows[7]]
    ]


def add_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *[f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS],
        "map('a', 1) as `odd.name`",
    )


def lowered(text):
    return (text or "").encode().lower().decode()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()
