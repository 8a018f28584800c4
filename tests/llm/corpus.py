"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

SYLLABLES = [
    "an",
    "ber",
    "ción",
    "do",
    "él",
    "fa",
    "gü",
    "ho",
    "is",
    "ju",
    "ka",
    "lo",
    "mi",
    "nu",
    "or",
    "pe",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    spans kept n_words n_removed bucket shard row count train score digest cell item_ids draw good probability host
    path rule section slice low position
""".split()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words, in which short words repeat far more often than long ones."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text with symbol noise, all caps or navigation menu separators."""
    words = prose(rng, n_words).split()
    noisy_variants = [
        " ".join(word + 3 * rng.choice("#*$") for word in words),
        "!! ".join(words).upper(),
        " | ".join(words),
    ]
    return rng.choice(noisy_variants)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def edge_case_rows() -> Rows:
    """Return rows with nulls, empty and very long texts, unusual whitespace, self-overlap, and extreme or duplicate ids."""
    rng = random.Random(1)
    text = prose(rng, 80)
    return [
        (-(2**63), text),
        (2**63 - 1, text),
        (None, prose(rng, 70)),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (9004, "One"),
        (9005, "one"),
        (9006, "two\u00a0words\u2003É 😀\x00"),
        (9007, "la " * 300),
        (9008, "x" * 5000),
        (9009, prose(rng, 30_000) + " " + text),
        (9010, "\t" + text.replace(" ", " \r\n ") + "  "),
        (9011, "same line\nsame line\n\n\nsame line \n \n \nsame line"),
        (9012, prose(rng, 60)),
        (9012, prose(rng, 60)),
        (9012, None),
        (9013, text[::-1]),
        (9013, text[::-1]),
        (9014, "\x00" * 150),
    ]


def rows_with_duplicates(seed: int = 0, n_docs: int = 150) -> Rows:
    """Generate documents with random ids, exact and near duplicates, shared passages and common boilerplate."""
    rng = random.Random(seed)
    boilerplate = prose(rng, 12)
    passages = [prose(rng, rng.randint(10, 70)) for _ in range(8)]
    texts = []
    for _ in range(n_docs):
        if texts and rng.random() < 0.3:
            texts.append(
                replace_random_words(
                    rng, rng.choice(texts), rng.choice([0, 0, 1, 2, 5])
                )
            )
        else:
            parts = [
                prose(rng, rng.randint(0, 60)),
                boilerplate,
                prose(rng, rng.randint(0, 30)),
                rng.choice(passages),
            ]
            texts.append(" ".join(parts[: rng.randint(2, 4)]))
    return list(zip(rng.sample(range(5 * n_docs), n_docs), texts))


def make_corpus_df(spark: SparkSession, rows: Rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns from the rows."""
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "text": [text for _, text in rows],
    }
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b c"], F.lit("extra"))
    )


def max_text_by_id(rows: Rows) -> dict[int, str | None]:
    """Return the bytewise maximum text for each non-null id, ordered by id."""
    rows_with_ids = ((doc_id, text) for doc_id, text in rows if doc_id is not None)
    return dict(
        sorted(
            rows_with_ids,
            key=lambda row: (row[0], row[1] is not None, (row[1] or "").encode()),
        )
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def runs(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
