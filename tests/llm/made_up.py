"""Small test corpora. All words, insults and data defects are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

_SYLLABLES = "ka lo mi nu pe ra si tö vé zu bra cle".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark, rows: list[tuple], schema: str, n_partitions: int = 3):
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not rows:
        return empty_df
    arrow_schema = empty_df.toArrow().schema
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema)).repartition(
        n_partitions
    )


def make_corpus(spark, texts: list[str | None]):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows/IDs."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \t\n", None),
        (4, random_text(4, 200_000), "books"),
        (5, random_text(5, 150), "web"),
        (5, random_text(5, 150), "web"),
        (6, random_text(6, 90), None),
        (6, random_text(7, 90), "books"),
        (None, random_text(8, 120), "web"),
        (-9, "x" * 3_000, "web"),
        (2**62, "日本語 🎵 naïve\x00 İstanbul it's <|endoftext|> 1,5.", "web"),
    ]


def make_edge_case_corpus(spark, *extra_columns: str):
    """Create a DataFrame from :func:`edge_case_rows`, adding the named extra columns."""
    docs = table(spark, edge_case_rows(), DOCUMENTS_SCHEMA)
    return docs.selectExpr("*", *[f"'own' AS `{name}`" for name in extra_columns])
