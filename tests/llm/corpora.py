"""Builders for small test corpora. All words, languages and addresses are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": "ka ti mo ru sen da po li ne ba".split(),
    "bb": "schw ich ung eit ück ver zt pf ög lä".split(),
    "cc": "да ни ко ры мел ст пу же вы ля".split(),
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key rank digest node leak verdict v words score kept rejected ids length start host class_id"
    " contaminated licence directory features winners offset"
).split()


def generate_text(seed: object, num_words: int = 80, language: str = "aa") -> str:
    rng = random.Random(repr(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholder words."""
    words = text.split()
    for position in positions:
        words[position] = f"other{position}x{sum(positions)}"
    return " ".join(words)


def documents(rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame with extra columns that collide with the operators' internal names."""
    df = make_df(schema, rows)
    extra_columns = [
        name
        for name in [*INTERNAL_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank and long texts, a null id, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text("long", 30_000)),
        (None, generate_text("no id")),
        (5, generate_text("twice")),
        (5, generate_text("twice")),
        (6, generate_text("one id")),
        (6, generate_text("two texts") + " 😀 é\0"),
    ]
