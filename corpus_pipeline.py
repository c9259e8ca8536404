"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. Every stage except the last preserves
the schema of ``docs``, including any extra columns.

Every row is treated as a document and processed in full, even if its id is null or duplicated. Null and empty texts
pass the filters but are near duplicates of each other, so one is retained and packed as a single end token. One copy
of each duplicate row is also retained; among other near duplicates, the smallest id is kept. Empty input produces no
sequences.

Line deduplication runs before document deduplication, so a text with ten or more copies is treated as boilerplate:
every copy is reduced to an empty text, and none of its content is packed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.decontamination import Decontaminator
from starweave.llm.line_dedup import remove_common_lines
from starweave.llm.queries import (
    TOXICITY_THRESHOLD,
    train_toxicity_model,
    build_packing_plan,
    read_corpus_table,
)
from starweave.llm.simhash import remove_near_duplicates
from starweave.workspace import IterationCheckpoint, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).remove_toxic(docs, TOXICITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents. Keeps every document and recomputes ``n_chars`` if present."""
    stripped = remove_common_lines(docs).documents()
    return (
        stripped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else stripped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, using SimHash on three-word shingles and Hamming distance <= 3."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).remove_contaminated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is checkpointed to Parquet, replacing the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
