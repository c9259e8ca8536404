"""The integer-encoded rating matrix used for similarity computations."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starweave.functions.numeric import snap_to_zero
from starweave.operators.ranking import with_monotonic_id
from starweave.operators.ratings import (
    BUSINESS,
    MIDDLE_STARS,
    USER,
    average_duplicates,
    distinct_pairs,
    select_kind,
    rating_stats,
    replace_ids,
)
from starweave.workspace import cached, materialize


def other_kind(kind: str) -> str:
    return BUSINESS if kind == USER else USER


@dataclass(frozen=True)
class RatingMatrix:
    """One rating per user and business, keyed by 8-byte surrogate codes.

    Codes preserve the sort order of their ids, so any "smaller id" rule also applies to them, and the large
    pair shuffles carry no strings. Users and businesses never share a code. Both degrees are denormalized onto
    each entry, so downstream joins can size their salt without a lookup.

    ids: (kind, id, n_ratings, mean_stars, code)
    entries: (user, business, stars, user_degree, user_mean, business_degree, business_mean)
    """

    ids: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, raw_ratings: DataFrame) -> Self:
        """Index raw (user_id, business_id, stars) rows, dropping invalid rows and averaging duplicates."""
        return cls.index(average_duplicates(raw_ratings).drop("n_rows"))

    @classmethod
    def index(cls, ratings: DataFrame) -> Self:
        """Index ratings that already have one valid row per pair. Extra columns are preserved on the entries."""
        with cached(ratings):
            ids = with_monotonic_id(rating_stats(ratings), ["kind", "id"], "code")
            return cls(
                ids,
                materialize(
                    replace_ids(
                        ratings, ids, "code", degree="n_ratings", mean="mean_stars"
                    )
                ),
            )

    @property
    def users(self) -> DataFrame:
        """One row per user: (user_id, user, user_degree, user_mean)."""
        return _get_id_stats(self.ids, USER)

    @property
    def businesses(self) -> DataFrame:
        """One row per business: (business_id, business, business_degree, business_mean)."""
        return _get_id_stats(self.ids, BUSINESS)

    @cached_property
    def _totals(self) -> Row:
        degree = F.col("n_ratings")
        return self.ids.agg(
            *[
                F.max(F.when(F.col("kind") == kind, degree)).alias(kind)
                for kind in (USER, BUSINESS)
            ],
            (F.sum(degree * F.col("mean_stars")) / F.sum(degree)).alias("mean_stars"),
        ).first()

    def largest_degree(self, kind: str) -> int:
        """Return the maximum number of ratings per user or per business, depending on ``kind``."""
        return self._totals[kind] or 0

    @property
    def mean_stars(self) -> float:
        """The global mean rating, or the midpoint of the scale if there are no ratings."""
        return (
            MIDDLE_STARS if self._totals.mean_stars is None else self._totals.mean_stars
        )

    def vectors(
        self, kind: str, centered_on: str | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return users or businesses as sparse vectors: (entity, token, value, size, token_size).

        Tokens are the ids of the other kind. ``size`` counts the entity's tokens and ``token_size`` the
        token's entities. ``centered_on`` names the kind whose overall mean is subtracted from each rating.
        """
        token = other_kind(kind)
        value = (
            snap_to_zero(F.col("stars") - F.col(f"{centered_on}_mean"))
            if centered_on
            else F.col("stars")
        )
        return self.entries.select(
            F.col(kind).alias("entity"),
            F.col(token).alias("token"),
            value.alias("value"),
            F.col(f"{kind}_degree").alias("size"),
            F.col(f"{token}_degree").alias("token_size"),
            *keep,
        )

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Return each distinct requested pair with both ids' code, degree and mean; null for ids unseen in training."""
        return (
            distinct_pairs(requests)
            .join(self.businesses, "business_id", "left")
            .join(self.users, "user_id", "left")
        )

    def encode_pairs(self, pairs: DataFrame, kind: str) -> DataFrame:
        """Add entity_1, size_1, entity_2 and size_2 to (<kind>_id_1, <kind>_id_2) pairs, dropping unseen ids."""
        for suffix in ("1", "2"):
            codes = select_kind(
                self.ids,
                kind,
                **{f"entity_{suffix}": "code", f"size_{suffix}": "n_ratings"},
            )
            pairs = pairs.join(
                codes.withColumnRenamed(f"{kind}_id", f"{kind}_id_{suffix}"),
                f"{kind}_id_{suffix}",
            )
        return pairs

    def names(self, kind: str) -> DataFrame:
        """Return the (name, entity) lookup table that maps each code of one kind to its id."""
        return select_kind(self.ids, kind, entity="code").toDF("name", "entity")

    def decode(self, df: DataFrame, kind: str, **id_names: str) -> DataFrame:
        """Replace code columns with their ids, preserving column order. Each keyword is ``code_column="id_column"``."""
        output_cols = [id_names.get(column, column) for column in df.columns]
        for code_col, id_col in id_names.items():
            df = df.join(self.names(kind).toDF(id_col, code_col), code_col)
        return df.select(*output_cols)

    def decode_pairs(self, pairs: DataFrame, kind: str) -> DataFrame:
        """Replace entity_1 and entity_2 with <kind>_id_1 and <kind>_id_2."""
        return self.decode(
            pairs, kind, entity_1=f"{kind}_id_1", entity_2=f"{kind}_id_2"
        )


def _get_id_stats(ids: DataFrame, kind: str) -> DataFrame:
    return select_kind(
        ids,
        kind,
        **{kind: "code", f"{kind}_degree": "n_ratings", f"{kind}_mean": "mean_stars"},
    )
