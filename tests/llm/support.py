"""Test helpers and small corpora. All texts are synthetic, including the garbled ones."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridflow.llm.arrays import Ragged

_WORDS = """
    the of and to in that was for with from they have this which were their said each about would there could other
    river market winter garden letter morning village window music bridge doctor forest kitchen history mountain
    opened carried walked watched found began moved turned called asked kept built wrote heard brought learned
    quiet early small bright heavy careful distant simple narrow warm often never again slowly together almost
""".split()


def prose(seed: int, words: int = 60) -> str:
    """Generate random sentences. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(_WORDS) + ("." if i % 11 == 10 else "") for i in range(words)
    )


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


# (doc_id, text) rows: null, empty and blank texts, special characters, null and duplicate IDs, duplicate rows, long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Ünï\u00a0code ▁ \U0001f50b 漢字 e\u0301 \x00 \x01 <|endoftext|> #*$%&|<>"),
    (None, prose(1)),
    (None, prose(2)),
    (6, prose(3)),
    (6, prose(4)),
    *[(7, prose(5))] * 3,
    (-(2**63), prose(6, 40_000)),
    (2**63 - 1, "ab" * 3_000),
]

# Column names the operators use internally, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = "key row id Shard slot kept score ids spans n_tokens text_hash rank source target record a.b `".split()


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples, or from bare texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        lit(None).alias("lang"),
    )


def make_ragged(*texts: str | None) -> Ragged:
    return Ragged.of_binary([text and text.encode() for text in texts])


def as_lists(ragged: Ragged) -> list[list]:
    return [row.tolist() for row in ragged]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
