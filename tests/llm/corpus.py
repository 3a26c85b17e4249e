"""Builders for small test corpora. All text in these tests is synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "\n\nTwo  WORDS\r\n",
    "Ünï cödé İstanbul 中文 😀 é\x1c\x85 \x00",
    "a" * 3_000,
    "so it goes on and on\n" * 2_000,
]

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve".split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_MAP))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate about ``num_words`` words as sentences separated by spaces or newlines."""
    sentences = (
        " ".join(generate_words(rng, 10)).capitalize() + "."
        for _ in range(max(1, num_words // 10))
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts or partial row dicts; ``doc_id`` defaults to the 0-based index."""
    records = [
        {
            "doc_id": index,
            "lang": "en",
            "source": "web",
            **(row if isinstance(row, dict) else {"text": row}),
        }
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)


def labels(spark: SparkSession, column: str, labels_by_id: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(list(labels_by_id), pa.int64()),
                column: pa.array(labels_by_id.values(), pa.int32()),
            }
        )
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
