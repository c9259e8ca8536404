"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
    row id_hash text_hash score label weight hash lines ids fingerprint verdict measures sequence licenses windows
    statistics payload count part start offset sequence_id
""".split()


def generate_text(
    seed: int, words: int = 60, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    """Generate sentences of ten synthetic words each."""
    rng = random.Random(seed)
    word_list = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(word_list[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and duplicate IDs, exact duplicates, and null, empty, blank, Unicode and very long text."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (None, generate_text(901)),
        (None, None),
        (-4, generate_text(902)),
        (-4, generate_text(902)),
        (-4, generate_text(903)),
        (-5, "ÄÖ İß    漢字。 😀\x00 é <|endoftext|>\r\n12,5 %"),
        (-6, generate_text(904, 60_000).replace(". ", ".\n")),
        (-7, "x" * 300_000),
    ]


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_sorted_ids(rows: Iterable[tuple]) -> list:
    return sorted((row[0] for row in rows), key=str)
