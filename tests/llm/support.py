"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df
from varve.llm.tokenization import resolve_tokenizer_path

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als".split(),
}
SYLLABLES = "ba ken dor mil ru sa tion gle pra ve lo nis the ard ing".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "twice over",
    "twice over",
    "trailing spaces  ",
    "It's   they'LL\n\nwon't.\nNext, line!\n \n 12 345½",
    "no\u00a0break\u2003space \u0085x \x1c\x1f \x00 \u200b",
    "Zoe\u0308 ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße \u212a 漢字とかな \U0001f600\U0001f600 \ua7ce\U000323b0a",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>,",
]


def generate_prose(seed: int, n_words: int = 150, lang: str = "en") -> str:
    """Generate sentences and lines that mix pseudo-words with the language's common words."""
    rng, parts = random.Random(seed), []
    weights = [1 / rank for rank in range(1, 21)]
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choices(COMMON_WORDS[lang], weights)[0]
            if rng.random() < 0.35
            else pseudo_word
        )
        word = word.capitalize() if not parts or "." in parts[-1] else word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(parts).strip()


def generate_junk(seed: int, n_words: int = 150) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    corrupted_texts = [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[:5] for _ in range(n_words // 5)),
    ]
    return corrupted_texts[seed % 4]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", *enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus a column whose name requires quoting."""
    return df.withColumns(
        {**dict.fromkeys(names, lit("mine")), "odd.name": lit(None).cast("int")}
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
