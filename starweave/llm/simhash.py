"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts get fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.hamming import find_hamming_edges
from starweave.llm.joins import (
    ROW_KEY,
    wrap_rows,
    skew_aware_join,
    row_key,
    anti_join_by_row_key,
)
from starweave.llm.text import map_texts
from starweave.operators.graph import connected_components
from starweave.workspace import materialize

SEED = 42


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of each text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates, so a tie gives 0. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    return map_texts(
        text,
        lambda texts: pa.array(
            np.frombuffer(b"".join(map(compute_fingerprint, texts)), np.int64)
        ),
        "long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, component_size) for every document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the document's connected component; it is null only if every id in the component is null. Null
    and empty texts share a fingerprint and therefore form one group. Duplicate input rows each produce an output row.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group in ``near_duplicate_groups``, preserving all columns."""
    duplicates_df = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    key_counts_df = materialize(
        duplicates_df.groupBy(
            *ROW_KEY, (F.col("leader") == _dedup_sort_key()).alias("leads")
        ).count()
    )
    # Exact duplicates of a leader row share its row key, so they are deduplicated separately.
    duplicate_leader_keys_df = materialize(
        key_counts_df.filter("leads AND count > 1").select(ROW_KEY)
    )
    deduped_leaders_df = (
        wrap_rows(docs)
        .join(duplicate_leader_keys_df, ROW_KEY, "left_semi")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
    return anti_join_by_row_key(
        docs, key_counts_df.filter("NOT leads OR count > 1")
    ).union(deduped_leaders_df)


def _dedup_sort_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "text_hash"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's row key, id and fingerprint, plus its group's size and representative (``leader``).

    Fingerprints are deduplicated first, so the Hamming search never processes groups of exact duplicates.
    """
    fingerprints_df = materialize(
        docs.select(
            *row_key(),
            "doc_id",
            simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("own"), F.count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "component")
    duplicates_df = distinct_df.join(components_df, "fingerprint", "left").filter(
        "n > 1 OR component IS NOT NULL"
    )
    duplicates_df = materialize(
        duplicates_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups_df = duplicates_df.groupBy("component").agg(
        F.min("own").alias("leader"),
        F.sum("n").alias("component_size"),
        F.count("*").alias("n_prints"),
    )
    leaders_df = skew_aware_join(
        duplicates_df, materialize(groups_df), "component", "n_prints"
    )
    leaders_df = materialize(
        leaders_df.select("fingerprint", "n", "leader", "component_size")
    )
    return skew_aware_join(
        fingerprints_df, leaders_df, "fingerprint", "n", "left"
    ).withColumns(
        {
            "leader": F.coalesce("leader", _dedup_sort_key()),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )
