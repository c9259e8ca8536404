"""Group spelling variants by mapping each rare word to a much more frequent word at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.gram_index import find_one_edit_pairs
from starweave.operators.frames import union_all
from starweave.operators.overlap import symmetrize_pairs
from starweave.workspace import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    raw_word = F.col("run")
    is_ascii = F.octet_length(raw_word) == F.length(raw_word)
    word = F.when(is_ascii, F.lower(raw_word)).otherwise(
        F.translate(raw_word, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 5
) -> DataFrame:
    """Return (word, n) for words with at least ``min_length`` code points and at least ``min_count`` occurrences."""
    filtered_df = occurrences.filter(F.length("word") >= min_length)
    return (
        filtered_df.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(word_counts: DataFrame, dominance: float = 5) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each distinct word in a (word, n) vocabulary.

    ``n_near`` counts the word's neighbors: words that differ by one inserted, deleted or substituted code point.
    ``form`` is the most frequent neighbor, with ties going to the first in code point order, provided it is at least
    ``dominance`` times as frequent as the word. Otherwise ``form`` and its count ``form_n`` are null. ``root`` is the
    last word in the chain of forms and identifies the group; a word with no form is its own root.

    Counts for duplicate words are summed. Rows with a null word or without a positive count are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must exceed 1, or forms could lead in a circle; it is {dominance}"
        )
    word_counts = materialize(
        word_counts.filter("word IS NOT NULL AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    neighbors_df = symmetrize_pairs(
        find_one_edit_pairs(word_counts), ["word", "other"], "word", "form"
    ).join(word_counts.toDF("form", "form_n"), "form")
    top_neighbor = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    neighbor_stats_df = neighbors_df.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbor.alias("best")
    )
    dominant_form = F.when(
        F.col("best.form_n") >= dominance * F.col("n"), F.col("best")
    )
    word_forms_df = materialize(
        word_counts.join(neighbor_stats_df, "word", "left")
        .withColumn("best", dominant_form)
        .select(
            "word",
            "best.form",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            "best.form_n",
        )
    )
    return _propagate_roots(word_forms_df).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _propagate_roots(word_forms_df: DataFrame) -> DataFrame:
    """Propagate each root to its descendants, one tree level at a time.

    Counts shrink by at least the dominance factor per level, so the trees are shallow. Each form has a bounded number
    of neighbors, so the join key is not skewed, regardless of group size.
    """
    levels = [word_forms_df.filter("form IS NULL").withColumn("root", F.col("word"))]
    while not levels[-1].isEmpty():
        levels.append(
            materialize(
                word_forms_df.join(
                    levels[-1].selectExpr("word AS form", "root"), "form"
                )
            )
        )
    return union_all(levels)
