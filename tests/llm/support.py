"""Helpers for building small test corpora. All texts, pages and vectors are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pinpost.llm.tokens import DEFAULT_VOCABULARY, EOS_TOKEN_ID
from tests.support import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "size key range record words hashes hash place length items text_hash hit_words parts document"
    " node label group stays fingerprint draw count turn row digest blocks lists piece ids anchor"
    " is_anchor positive rank features votes kind pos col deviation region shelf pin"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!?",
    "Été ΣΑΣ İ 漢字 😀 x\u0085y\x1cz",
    "<|endoftext|> It's é.",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit(f"own {name}") for name in names})


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text, lang) DataFrame with extra clashing columns."""
    df = make_df(spark, "doc_id long, text string, lang string", rows)
    return with_clashing_columns(df).repartition(3)


def words(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(
    seed: int, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, count, alphabet))


def vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    """Encode the full text directly with the tokenizers library and append the EOS token id."""
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
