"""Find all word pairs at edit distance 1 using variable-length grams (based on Li, Wang and Yang, VLDB 2007).

The *gram* at a position in a word is the shortest substring starting there that is not frequent in the vocabulary.
Common syllables therefore produce long grams and rare ones short grams, which keeps posting lists short. A gram
depends only on its own characters, so an edit affects only the grams that overlap it. A word's *affected-gram bound*
is the most grams a single edit can affect; a word one edit away is missing from at most that many of its lists.

Candidates come from the posting lists of the two rarest grams that cannot both be affected by one edit. The other
lists are never read: each posting carries a bit signature of all its word's grams, which is checked against the
bound. The remaining candidates are then verified. Lists that are still too long are further partitioned by deletion
keys, that is, the word with one character removed.
"""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starweave.operators.skew import repartition_full_width
from starweave.workspace import materialize

# Maximum postings plus probes per list for a direct join. Affects the join strategy only, not results.
LONGEST_LIST = 4096

_OPENING, _CLOSING = "<", ">"
# Longer words use their digest as ``name``, since storing the full word in every posting would take quadratic space.
_SHORT_WORD = 48
_DECOMPOSED_SCHEMA = (
    "name string, spelling string, size int, grams array<string>, signature long, "
    "probes array<struct<length: int, position: int, gram: string, wanted: long, affected: int>>"
)


@dataclass(frozen=True)
class GramDictionary:
    """Occurrence counts of ``frequent`` substrings, defining grams of ``shortest`` to ``longest`` characters."""

    frequent: dict[str, int]
    shortest: int = 2
    longest: int = 8

    @classmethod
    def learn(
        cls,
        words: DataFrame,
        shortest: int = 2,
        longest: int = 8,
        min_frequency: int = 64,
        max_size: int = 300_000,
    ) -> Self:
        """Count the substrings of all ``word`` values and prune those with at most ``min_frequency`` occurrences.

        For large vocabularies the threshold is raised so that fewer than ``max_size`` substrings remain. This makes
        some posting lists longer but does not affect recall.
        """
        if not 1 <= shortest < longest:
            raise ValueError(f"grams cannot vary from {shortest} to {longest} letters")
        padded = F.concat(F.lit(_OPENING), "word", F.lit(_CLOSING))
        lookaheads = F.regexp_extract_all(
            padded, F.lit(f"(?s)(?=(.{{{shortest},{longest - 1}}})).")
        ).alias("ahead")
        windows = (
            words.select(F.explode(lookaheads).alias("window"))
            .groupBy("window")
            .count()
        )
        substrings = windows.withColumn(
            "size", F.explode(F.sequence(F.lit(shortest), F.length("window")))
        )
        counts = substrings.groupBy(F.left("window", "size")).agg(
            F.sum("count").alias("count")
        )
        n_substrings = (words.agg(F.sum(F.length(padded))).first()[0] or 0) * (
            longest - shortest
        )
        frequent = counts.where(
            F.col("count") > max(min_frequency, n_substrings / max_size)
        ).toArrow()
        return cls(
            dict(zip(frequent[0].to_pylist(), frequent[1].to_pylist())),
            shortest,
            longest,
        )

    def decompose(self, word: str, length: int) -> list[str]:
        """Return the gram at each position of the padded word, as indexed for words of the given ``length``.

        Grams are capped at half the padded length; otherwise a single edit could affect all of them.
        """
        padded, grams = _OPENING + word + _CLOSING, []
        shortest = min(self.shortest, length // 2 + 1)
        longest = min(self.longest, (length + 3) // 2)
        for start in range(len(padded) - shortest + 1):
            end = start + shortest
            limit = min(start + longest, len(padded))
            while end < limit and padded[start:end] in self.frequent:
                end += 1
            grams.append(padded[start:end])
        return grams

    def probes(self, word: str, length: int) -> list[dict]:
        """Return probes for two posting lists that together contain every word of ``length`` one edit away.

        ``length`` is the word's own length or one less. Either the first gram precedes the edit and keeps its
        position, or the second follows the edit and keeps its offset from the end.
        """
        grams = self.decompose(word, length)
        costs = [
            (self.frequent.get(gram, 0) + 1 / len(gram), start)
            for start, gram in enumerate(grams)
        ]
        suffix_min = list(accumulate(reversed(costs), min))[::-1]
        _, first, second = min(
            (cost + suffix_min[end][0], start, suffix_min[end][1])
            for cost, start in costs
            if (end := start + len(grams[start])) < len(grams)
        )
        common_fields = {
            "length": length,
            "wanted": signature(grams),
            "affected": max_affected_grams(grams),
        }
        return [
            {**common_fields, "position": first, "gram": grams[first]},
            {
                **common_fields,
                "position": second + length - len(word),
                "gram": grams[second],
            },
        ]


def max_affected_grams(grams: list[str]) -> int:
    """Return the maximum number of a word's grams that one substitution or deletion can affect."""
    deltas = [0] * (len(grams) + max(map(len, grams)))
    for start, gram in enumerate(grams):
        deltas[start] += 1
        deltas[start + len(gram)] -= 1
    return max(accumulate(deltas))


def signature(grams: list[str]) -> int:
    """Hash the grams into a 63-bit mask. A word missing n of these bits is missing at least n of the grams."""
    return sum({1 << zlib.crc32(gram.encode()) % 63 for gram in grams})


def find_one_edit_pairs(
    words: DataFrame, dictionary: GramDictionary | None = None
) -> DataFrame:
    """Return one (word, other) row for each pair of ``word`` values at edit distance 1.

    ``words`` must be materialized and distinct. An edit inserts, deletes or substitutes one code point. Nulls are
    ignored. The result does not depend on ``dictionary``, which is learned from ``words`` by default.
    """
    words = words.select("word").dropna()
    decomposed = materialize(
        _decompose_words(words, dictionary or GramDictionary.learn(words))
    )
    postings = decomposed.select(
        "name", "size", "signature", F.posexplode("grams").alias("position", "gram")
    ).select(
        F.xxhash64("size", "position", "gram").alias("list"),
        F.col("name").alias("other"),
        "signature",
    )
    probes = decomposed.select(
        F.col("name").alias("word"), "size", F.inline("probes")
    ).select(
        F.xxhash64("length", "position", "gram").alias("list"),
        "word",
        "size",
        "length",
        "wanted",
        "affected",
    )
    list_sizes = (
        postings.select("list").union(probes.select("list")).groupBy("list").count()
    )
    hot_lists = materialize(list_sizes.where(F.col("count") > LONGEST_LIST))

    cold_probes = repartition_full_width(
        probes.join(hot_lists, "list", "left_anti"), "list"
    )
    pairs = _within_bound(
        cold_probes.join(repartition_full_width(postings, "list").hint("merge"), "list")
    )
    word_lookup = decomposed.select("name", "spelling")
    if not hot_lists.isEmpty():
        hot_sides = (
            side.join(hot_lists, "list", "left_semi") for side in (probes, postings)
        )
        pairs = pairs.union(
            _within_bound(_join_on_deletion_keys(*hot_sides, word_lookup))
        )
    pairs = materialize(pairs.distinct())
    return (
        pairs.where("is_verified")
        .select("word", "other")
        .union(_verify_candidate_pairs(pairs.where("NOT is_verified"), word_lookup))
    )


def _decompose_words(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_DECOMPOSED_SCHEMA))

    def build_record(word: str) -> dict:
        size = len(word)
        grams = dictionary.decompose(word, size)
        return {
            "name": (
                word
                if size <= _SHORT_WORD
                else hashlib.sha256(word.encode()).hexdigest()
            ),
            "spelling": word,
            "size": size,
            "grams": grams,
            "signature": signature(grams),
            "probes": (
                dictionary.probes(word, size) + dictionary.probes(word, size - 1)
                if word
                else []
            ),
        }

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(build_record, batch["word"].to_pylist())), schema
            )

    return repartition_full_width(words, "word").mapInArrow(
        decompose_batches, _DECOMPOSED_SCHEMA
    )


def _join_on_deletion_keys(
    probes: DataFrame, postings: DataFrame, word_lookup: DataFrame
) -> DataFrame:
    """Join probes to postings on list and deletion key, so that nearly every candidate pair is a true match."""

    def deletion_keys(include_position: Column) -> Column:
        def deletion_key(position: Column) -> Column:
            return F.xxhash64(
                F.overlay("spelling", F.lit(""), position, 1),
                F.when(include_position, position),
            )

        return F.transform(F.sequence(F.lit(1), F.length("spelling")), deletion_key)

    def explode_keys(df: DataFrame, column: str, keys: Column) -> DataFrame:
        return df.join(word_lookup.toDF(column, "spelling"), column).select(
            *df.columns, F.explode(keys).alias("rest")
        )

    keyed_probes = explode_keys(
        probes,
        "word",
        F.array_distinct(deletion_keys(F.col("size") == F.col("length"))),
    )
    keyed_postings = explode_keys(
        postings,
        "other",
        F.array_append(deletion_keys(F.lit(True)), F.xxhash64("spelling")),
    )
    return keyed_probes.join(keyed_postings.hint("merge"), ["list", "rest"])


def _within_bound(candidates: DataFrame) -> DataFrame:
    """Return (word, other, is_verified) for pairs within the affected-gram bound. Short words are verified inline."""
    word = F.col("word")
    other = F.col("other")
    is_short = F.col("size") <= _SHORT_WORD
    passes_filter = (
        F.when(
            F.bit_count(F.col("wanted").bitwiseAND(F.bitwise_not("signature")))
            > F.col("affected"),
            False,
        )
        .when((F.col("size") == F.col("length")) & (word >= other), False)
        .when(is_short, F.levenshtein(word, other, 1) == 1)
        .otherwise(True)
    )
    return candidates.where(passes_filter).select(
        "word", "other", is_short.alias("is_verified")
    )


def _verify_candidate_pairs(pairs: DataFrame, word_lookup: DataFrame) -> DataFrame:
    """Resolve long-word digests and keep the pairs one edit apart. Comparing prefixes and suffixes is linear time."""

    def first_mismatch(left: Column, right: Column) -> Column:
        chars_equal = F.zip_with(
            F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
        )
        return F.array_position(chars_equal, False)

    word_lookup = word_lookup.where(F.length("spelling") >= _SHORT_WORD)
    for side in ("word", "other"):
        pairs = (
            pairs.join(word_lookup.toDF(side, "spelling"), side)
            .drop(side)
            .withColumnRenamed("spelling", side)
        )
    word, other = F.col("word"), F.col("other")
    is_one_edit = first_mismatch(word, other) + first_mismatch(
        F.reverse(word), F.reverse(other)
    ) > F.length(word)
    return pairs.where((F.length(word) >= F.length(other)) & is_one_edit).select(
        "word", "other"
    )
