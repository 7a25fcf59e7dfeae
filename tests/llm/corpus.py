"""Small test corpora. All words, toxic terms and low-quality text are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ["ka", "lo", "mi", "ren", "sha", "tu", "vel", "or", "é", "bin", "da", "zu"]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is", "was", "for", "on"]

# Column names the operators use internally. Extra input columns with these names must not affect results.
COLLIDING_COLUMNS = (
    "row version start end digest anchor place wanted all node label key size origin offset block turn found count "
    "token identity range shard toxic leaf rank outcomes row_id rare weight words"
).split()

# Inputs every operator must handle: null, blank, a single word, unusual whitespace, non-Latin scripts, a NUL byte.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Word",
    "  two\x0bWORDS joined ",
    "東京 🧭 ΟΔΟΣ İs é",
    'nul\0byte. "Quoted." (x!)',
]


def sentence(rng: random.Random, n_words: int | None = None) -> str:
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words or rng.randint(3, 14))
    ]
    return " ".join(words).capitalize() + "."


def generate_prose(rng: random.Random, n_sentences: int = 12) -> str:
    return "".join(
        sentence(rng) + rng.choice("   \n") for _ in range(n_sentences)
    ).strip()


def documents(
    spark: SparkSession, rows, sources=None, clashing: bool = False
) -> DataFrame:
    """Build a `documents` DataFrame from (doc_id, text) pairs."""
    rows = list(rows)
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources or ["web"] * len(rows), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(2)
    return (
        df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})
        if clashing
        else df
    )
