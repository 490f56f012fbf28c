"""Small test corpora and helpers for running operators on them. All texts are synthetic."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "tré", "su", "ßen", "or", "Ba", "日", "ñu"]


def generate_text(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def tangled(seed: int, size: int = 60) -> list[tuple]:
    """Generate an edge-case corpus.

    Covers exact and near duplicates, shared passages, periodic text, nulls, and duplicate rows
    and ids.
    """
    rng = Random(seed)
    passages = [
        generate_text(rng, num_words) for num_words in (5, 12, 13, 14, 22, 40, 70)
    ]
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        "a" * 700,
        "ab " * 300,
        "\x00\x00 \x00",
        "x y z",
    ]
    texts += [
        passages[2],
        passages[2].replace(" ", "\r\n"),
        f"{passages[5]}\n{passages[5]}",
    ]
    while len(texts) < size:
        prefix = generate_text(rng, rng.randint(0, 40))
        suffix = generate_text(rng, rng.randint(0, 9))
        parts = [prefix, rng.choice(passages), suffix]
        text = " ".join(parts)
        texts += [
            apply_random_edits(rng, text, rng.randint(0, 2))
            for _ in range(rng.choice([1, 1, 2, 4]))
        ]
    docs = list(zip(rng.sample(range(-5, 10 * size), len(texts)), texts))
    duplicate_row = (2**40, generate_text(rng, 60))
    return [
        *docs,
        duplicate_row,
        duplicate_row,
        (docs[-1][0], generate_text(rng, 50)),
        (None, texts[-1]),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: list, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame hash-partitioned by ``doc_id`` into three deterministic partitions."""
    return frame(spark, rows, schema).repartition(3, "doc_id")


def collect_results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as plain Python values, converting structs to tuples."""
    return [_to_plain_lists(row) for row in df.select(*columns).toArrow().to_pylist()]


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    actual = Counter(map(repr, actual))
    expected = Counter(map(repr, expected))
    assert (
        actual == expected
    ), f"unexpected: {actual - expected}; missing: {expected - actual}"


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [_to_plain_lists(row) for row in rows]


def _to_plain_lists(value):
    if isinstance(value, dict):
        return tuple(map(_to_plain_lists, value.values()))
    return list(map(_to_plain_lists, value)) if isinstance(value, list) else value
