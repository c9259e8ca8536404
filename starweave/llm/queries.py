"""Ready-made queries over the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.

The classifiers train on a subset of the documents, selected by a checksum of the id, and score all of them.
``held_out`` marks the rest, which can be used to measure accuracy. Null ids are neither trained on nor held out.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.conversations import split_conversations, tokenize_turns
from starweave.llm.decontamination import Decontaminator
from starweave.llm.language import fit_language_model
from starweave.llm.licenses import scan_licenses
from starweave.llm.line_dedup import remove_common_lines
from starweave.llm.packing import SequenceLimits, split_examples, pack_pieces
from starweave.llm.quality import document_statistics, fit_quality_model
from starweave.llm.repetition import RepetitionRules
from starweave.llm.sharding import SlotMapStore, build_manifest
from starweave.llm.simhash import near_duplicate_groups
from starweave.llm.tokenization import tokenize_documents
from starweave.llm.toxicity import ToxicityModel, fit_toxicity_model
from starweave.llm.warc import ORIGINAL_ID_FIELD, PAGE_ID_FIELD, read_warc, write_warc
from starweave.workspace import materialize, create_scratch_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SHORT_PIECE_TOKENS = 64
CONVERSATION_LIMITS = SequenceLimits(tokens=8192, segments=8, loss_tokens=6656)
NUM_SHARDS = 24


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and how restrictive they are."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with payload deduplication, then read the records back."""
    archives = write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        output or create_scratch_path(spark),
    )
    return read_warc(archives).select(
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("headers")[ORIGINAL_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score", "family"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return Decontaminator(benchmark).report(
        read_corpus_table(spark, data_dir, "documents")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    return (
        RepetitionRules()
        .apply(read_corpus_table(spark, data_dir, "documents"))
        .drop("repeat_spans")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the sentences responsible for it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scores.select(
        "doc_id",
        _held_out_flag(_in_fold(1, of=3)),
        "score",
        _predicted_label(TOXICITY_THRESHOLD),
        "sentences",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents, and return line counts and a digest of each remaining text."""
    report = remove_common_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).report()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return report.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality with a model trained on 80% of the labels."""
    statistics = materialize(
        document_statistics(read_corpus_table(spark, data_dir, "documents"))
    )
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        statistics, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(statistics).select(
        "doc_id", _held_out_flag(held_out), "score", _predicted_label(QUALITY_THRESHOLD)
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each piece."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each conversation's position in packed sequences that also cap examples and assistant tokens."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    pieces = split_conversations(
        tokenize_turns(turns, _tokenizer(tokenizer_dir), END_OF_DOCUMENT_ID),
        CONVERSATION_LIMITS,
    )
    packed = pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask"),
        CONVERSATION_LIMITS,
    )
    return packed.withColumnsRenamed({"doc_id": "conv_id", "doc_tokens": "conv_tokens"})


def sharded_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size. Reusing ``output`` rebalances the slot map there.

    ``slot`` is the document's position within its shard. ``grown_shard`` is null: a document's shard after adding
    one more depends on the sizes of all other documents and is only determined by rebalancing.
    """
    manifest = materialize(
        build_manifest(read_corpus_table(spark, data_dir, "documents"))
    )
    slot_map = SlotMapStore(spark, output or create_scratch_path(spark)).balance(
        manifest, NUM_SHARDS
    )
    return slot_map.locate(manifest).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the two thirds of the labels that are not held out."""
    return fit_toxicity_model(docs, labels.filter(~_in_fold(1, of=3)))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with a checksum in place of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = split_examples(
        tokenize_documents(docs, _tokenizer(tokenizer_dir), END_OF_DOCUMENT_ID)
    ).drop("loss_mask")
    # Only short pieces can be split again, so drop the token ids of all others before the shuffle.
    pruned_cols = {
        "ids_crc32": F.crc32("ids"),
        "ids": F.when(F.col("length") <= SHORT_PIECE_TOKENS, F.col("ids")),
    }
    packed = pack_pieces(
        pieces.withColumns(pruned_cols), recut_up_to=SHORT_PIECE_TOKENS
    )
    checksum = F.coalesce(F.crc32("ids"), "ids_crc32").alias("ids_crc32")
    return packed.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
