"""Small corpora for the tests. All texts and languages are synthetic."""

from __future__ import annotations

import random
import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from orthoweave.llm.tokenizer import default_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["th", "er", "ing", "ou", "an", "st", "wh", "ly", "ed", "on"],
    "bb": ["sch", "ung", "ein", "keit", "ü", "pf", "tz", "ge", "ver", "ä"],
    "cc": ["ка", "ло", "ми", "ст", "ов", "ря", "же", "ну", "ть", "да"],
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    doc key row size score label lang_pred fingerprint component_id node host kept n_words weight
    target copies shard slot pool draw ids start count priority place values _slice _piece
""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 !!! ###",
    "ÄÖ İstanbul ǅ   non breaking space \u0085 x\x1cy",
    "日本語のテキスト、句読点。 😀😀 \U000e0041 é\x00end",
    "it's  they're\n\n we'll   \n'd <|endoftext|>  <|endoftext|>after.",
    "same line\nsame line\n\n\nsame line\n \n \nother\r\nother\r",
    "a b c a b c a b x y z",
    "x" * 70_000,
    generate_text(99, 60_000),
]

EDGE_CASE_ROWS = [
    *((doc_id, text, "aa", "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        (100 + n, generate_text(n, 60 + 9 * n, lang), lang, lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ),
    (200, generate_text(200, 80), None, None),
    (None, generate_text(201, 80), "aa", "aa"),
    (None, None, None, None),
    *[(202, generate_text(202, 70), "aa", "")] * 3,
    (203, generate_text(203, 70), "aa", "aa"),
    (203, generate_text(204, 70), "aa", "aa"),
    (-(2**63), generate_text(205, 70), "aa", "aa"),
    (2**63 - 1, generate_text(205, 70), "aa", "aa"),
]


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and optional language and source."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], SCHEMA
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary())


@cache
def ids_of(text: str | None, eos_id: int) -> tuple[int, ...]:
    return (
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        eos_id,
    )


def component_min_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each row's connected component; edges use row indices."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
