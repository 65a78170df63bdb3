"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import pyarrow as pa

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "ticket",
    "group",
    "node",
    "size",
    "words",
    "bucket",
    "found",
    "matches",
    "a.b",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(count: int, seed: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random alphabetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        "w" + str(word_id).translate(str.maketrans(string.digits, "abcdefghij"))
        for word_id in word_ids
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def get_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def make_edge_case_documents() -> list[tuple]:
    """Return null, blank, short and very long documents, duplicate rows, one ID with two texts, and null IDs."""
    duplicate_text = " ".join(generate_words(70, 901))
    long_text = " ".join(generate_words(30_000, 902))
    texts = [
        None,
        "",
        " \t\r\n",
        "",
        "one",
        "ONE",
        "two words",
        "Éa b \x1c ça\x00 😀",
        long_text,
        "x" * 50_000,
    ]
    return [
        *enumerate(texts, 9000),
        *[(9100, duplicate_text)] * 3,
        (9100, " ".join(generate_words(60, 903))),
        (None, duplicate_text),
        (None, None),
        (-5, "two\twords"),
    ]


def make_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows, with CONFLICTING_COLUMNS appended."""
    doc_ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        num_partitions
    )


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df) -> None:
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
