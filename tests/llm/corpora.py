"""Small test corpora with synthetic text generated from random syllables."""

from collections.abc import Sequence
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

_SYLLABLES = ["ba", "de", "fi", "go", "ku", "lé", "mo", "ni", "ra", "su", "tz", "vö"]
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "ROW_KEY",
        "row_key_",
        "_salt",
        "row",
        "node",
        "root",
        "bucket",
        "count",
        "kept",
        "label",
    ),
    *(
        "score",
        "passes",
        "spans",
        "ids",
        "held",
        "similarity",
        "digest",
        "point",
        "pruned",
    ),
]


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(Random(seed).choices(_WORDS, k=num_words))


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n",
    "one",
    "\N{BYTE ORDER MARK}İß 日本語 🙂\x00\N{NO-BREAK SPACE}\N{LINE SEPARATOR}end",
    "x" * 3000,
    generate_text(0, 30_000),
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with one language and source. IDs default to 0, 1, 2, etc."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in zip(ids, texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
