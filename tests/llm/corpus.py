"""Synthetic texts, documents and vectors for tests."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for four synthetic languages.
SYLLABLES = {
    "north": ["sk", "ju", "vø", "rn", "ek", "ald", "ig", "fj"],
    "south": ["la", "mi", "ño", "sa", "que", "ri", "do", "te"],
    "east": ["жи", "ко", "ва", "ст", "ну", "ре", "мы", "да"],
    "west": ["th", "ing", "wh", "ou", "ed", "ly", "sh", "ow"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 5678",
    "a",
    "Tab\tand no-break  spaces　 \r\n\n end ",
    "it's we'll 'LL ''re <|endoftext|> x<|endoftext|><|endoftext <|",
    "emoji 🙂🙂 and 𝒜stral 漢字 é \x00\x1c\x85",
    "x" * 70_000,
    "long " * 30_000,
]


def prose(seed: object, n_words: int, language: str = "west") -> str:
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", "", "", ",", "."])
        for _ in range(n_words)
    )
    return " ".join(words)


def junk(seed: int, n_words: int, language: str = "west") -> str:
    words = prose(seed, n_words, language).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [f"{word} |" for word in words],
        [words[position // 25] for position in range(n_words)],
    ]
    return " ".join(corrupted_variants[seed % len(corrupted_variants)])


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(f"edit {seed}")
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable | None = None,
    **columns: list,
) -> DataFrame:
    base_columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).repartition(3)


def make_embeddings_df(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    vectors = pa.array(list(vectors), pa.list_(pa.float32()))
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors})
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add string columns whose names may collide with an operator's own columns."""
    default_names = [
        "row",
        "key",
        "hash",
        "label",
        "count",
        "_salt",
        "_spread",
        "_column_0",
        "odd.name",
    ]
    return df.withColumns(
        dict.fromkeys([*default_names, *extra_names], F.lit("clutter"))
    )


def collect_dicts(df: DataFrame, *order: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def brute_force_top_k(
    vectors: np.ndarray, ids: Sequence[int], query_indices: Iterable[int], k: int
) -> list[tuple]:
    """Return top-k (query_id, rank, vec_id, score) by inner product, breaking ties by lowest ID."""
    neighbors = []
    for query_index in query_indices:
        scores = (vectors * vectors[query_index]).sum(axis=1).tolist()
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores, ids)
            if vec_id != ids[query_index]
        )
        neighbors += [
            (ids[query_index], rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbors)
