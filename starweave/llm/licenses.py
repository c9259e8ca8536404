"""Licence detection by sentence matching (after German, Manabe and Inoue, ASE 2010), using only Spark SQL functions.

Each text is encoded as a sequence of sentence ids, such as ``??<bsd.grant>?<bsd.source>?<bsd.binary>?``, where
``?`` is an unrecognised sentence. Rules are then applied in order, each replacing its matches with its licence.
No shuffle is required.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.license_rules import (
    ANY_NAME_PATTERN,
    CATEGORIES,
    LICENSE_KEYWORDS,
    NOTICE_PATTERN,
    NOTICE_NAME_PATTERNS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)

# Split at a full stop (except in "v. 2.0") or a blank line. Licence text is often wrapped, so one newline isn't enough.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[ \t\r]*+\n"
# An SPDX tag starts a sentence. Its expression joins ids with operators; the id after "with" is a licence exception.
_SPDX_TAG = "spdx-license-identifier"
_SPDX_ID = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?"
_SPDX_EXPRESSION = rf"^{_SPDX_TAG}[: \t(]++({_SPDX_ID}(?:[+) \t]++(?:and|or|with)[( \t]++{_SPDX_ID})*+)"
_SPDX_QUALIFIER = rf"\swith\s+{_SPDX_ID}|-only\b|-or-later\b"
_UNKNOWN = "?"


def scan_licenses(docs: DataFrame, max_gap: int = 3) -> DataFrame:
    """Return (doc_id, license, licenses, category, sentence_ids) for each document.

    ``licenses`` lists the distinct licences in order of appearance. ``license`` is the most restrictive one, with
    ties going to the earliest, and ``category`` is its category. "All rights reserved" is reported only if no
    licence is granted, since many licence headers start with it. ``sentence_ids`` lists the recognised sentences.
    Every licence in a notice or SPDX expression is reported, even if they are alternatives. An SPDX id without a rule
    is uppercased and gets the category ``unknown``, which ranks as stricter than only permissive and public-domain.
    Up to ``max_gap`` unrecognised sentences, such as clause numbers and names, may separate the sentences of a rule.

    Texts without a licence, including null and empty ones, get empty lists, a null ``license`` and the category
    ``unknown``. Texts are never truncated, and duplicate rows each get a result.
    """
    sequences = docs.select("doc_id", F.lower("text").alias("text")).select(
        "doc_id", _sentence_sequence(F.col("text")).alias("sequence")
    )
    matched = sequences.select(
        "doc_id",
        _apply_rules(F.col("sequence"), max_gap).alias("found"),
        F.array_distinct(F.regexp_extract_all("sequence", F.lit("<([^>]+)>"))).alias(
            "sentence_ids"
        ),
    )
    licenses = F.when(
        F.size("found") > 1, F.array_remove("found", ALL_RIGHTS_RESERVED)
    ).otherwise(F.col("found"))
    categories = list(CATEGORIES)
    categories.insert(categories.index("permissive"), "unknown")
    ranks = {rule.license: categories.index(rule.category) for rule in RULES}
    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))

    def sort_key(name: Column, position: Column) -> Column:
        rank = F.coalesce(rank_map[name], F.lit(categories.index("unknown")))
        return F.struct(rank.alias("rank"), position.alias("place"), name.alias("name"))

    return (
        matched.withColumn("licenses", licenses)
        .withColumn("strictest", F.array_min(F.transform("licenses", sort_key)))
        .select(
            "doc_id",
            F.col("strictest.name").alias("license"),
            "licenses",
            F.coalesce(
                F.get(F.lit(categories), F.col("strictest.rank")), F.lit("unknown")
            ).alias("category"),
            "sentence_ids",
        )
    )


def _sentence_sequence(lowercase_text: Column) -> Column:
    keyword_pattern = "|".join(LICENSE_KEYWORDS)
    sentence_ids = F.transform(
        F.split(
            F.replace(lowercase_text, F.lit(_SPDX_TAG), F.lit(f"\n\n{_SPDX_TAG}")),
            _SENTENCE_END,
        ),
        lambda raw: F.when(
            raw.rlike(keyword_pattern),
            F.concat(
                _parse_spdx_ids(raw), _match_sentence_ids(_normalize_sentence(raw))
            ),
        ).otherwise(""),
    )
    tokens = F.transform(
        sentence_ids, lambda ids: F.when(ids == "", _UNKNOWN).otherwise(ids)
    )
    return F.when(
        lowercase_text.rlike(keyword_pattern), F.array_join(tokens, "")
    ).otherwise("")


def _normalize_sentence(sentence: Column) -> Column:
    return F.trim(
        F.replace(
            F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "),
            F.lit("licenc"),
            F.lit("licens"),
        )
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the ids matched in a normalised sentence. Lines merged by a missing full stop can yield several."""
    combined_pattern = (
        r"\b(?:" + "|".join([*SENTENCE_PATTERNS.values(), NOTICE_PATTERN]) + r")\b"
    )

    def first_matching_id(patterns: dict[str, str], phrase: Column) -> Column:
        return F.coalesce(
            *(
                F.when(phrase.rlike(f"^(?:{pattern})$"), f"<{name}>")
                for name, pattern in patterns.items()
            )
        )

    def resolve_ids(phrase: Column) -> Column:
        notice_ids = F.transform(
            F.regexp_extract_all(phrase, F.lit(ANY_NAME_PATTERN), 0),
            lambda name: first_matching_id(NOTICE_NAME_PATTERNS, name),
        )
        return F.coalesce(
            first_matching_id(SENTENCE_PATTERNS, phrase), F.array_join(notice_ids, "")
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(sentence, F.lit(combined_pattern), 0), resolve_ids
        ),
        "",
    )


def _parse_spdx_ids(sentence: Column) -> Column:
    """Return a sentence id for each licence in the SPDX expression at the start of a raw sentence."""
    canonical_names = {rule.license.lower(): rule.license for rule in RULES}
    canonical_map = F.map_from_arrays(
        F.lit(list(canonical_names)), F.lit(list(canonical_names.values()))
    )
    expression = F.regexp_replace(
        F.regexp_extract(sentence, _SPDX_EXPRESSION, 1), _SPDX_QUALIFIER, ""
    )
    spdx_ids = F.array_except(
        F.regexp_extract_all(expression, F.lit(_SPDX_ID), 0), F.lit(["and", "or"])
    )
    sentence_ids = F.transform(
        spdx_ids,
        lambda spdx_id: F.format_string(
            "<spdx.%s>", F.coalesce(canonical_map[spdx_id], F.upper(spdx_id))
        ),
    )
    return F.array_join(sentence_ids, "")


def _apply_rules(sequence: Column, max_gap: int) -> Column:
    gap_pattern = f"{re.escape(_UNKNOWN)}{{0,{max_gap}}}"
    rules = F.arrays_zip(
        F.lit(
            [
                gap_pattern.join(re.escape(f"<{name}>") for name in rule.sentences)
                for rule in RULES
            ]
        ).alias("pattern"),
        F.lit([f"[{rule.license}]" for rule in RULES]).alias("license"),
    )
    rewritten = F.aggregate(
        rules,
        sequence,
        lambda acc, rule: F.regexp_replace(acc, rule.pattern, rule.license),
    )
    rewritten = F.regexp_replace(rewritten, r"<spdx\.([^>]+)>", "[$1]")
    return F.array_distinct(
        F.regexp_extract_all(
            F.when(sequence.contains("<"), rewritten).otherwise(""),
            F.lit(r"\[([^\]]+)\]"),
        )
    )
