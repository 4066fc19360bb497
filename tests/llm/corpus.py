"""Helpers for building small test corpora. All texts, including edge cases and corrupted ones, are synthetic."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bassin.operators.frames import create_small_dataframe

_SYLLABLES = "ba ne ri ko tu la mi so de pa ché ün th er on".split()


def generate_text(seed: Hashable, n_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_changes: int, seed: Hashable) -> str:
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.randrange(1000)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "\n\nTwo  words\r\n",
    "É é no-break space  　 \x1c\x85 İß",
    "it's I'LL we've 'd ' s 12,5% a1b2 !!! <|endoftext|> #*$%&|<>",
    "日本語のテキスト 😀👍🏽 \x00 é",
    "a " * 40,
    "same line\nsame line\n \n \nsame line ",
    "z" * 3000,
    generate_text("long", 12_000),
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_placeholder_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], lit("mine"))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def packed(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def build_shingles(tokens: Sequence, size: int) -> set[tuple]:
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_components(
    texts: Sequence, shingle_fn: Callable[..., set], threshold: str
) -> list[int]:
    """Label each text with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    shingle_sets, labels, min_jaccard = (
        list(map(shingle_fn, texts)),
        list(range(len(texts))),
        Fraction(threshold),
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and (overlap := len(a & b))
            and overlap >= min_jaccard * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
