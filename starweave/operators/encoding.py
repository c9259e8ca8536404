"""Dictionary encoding of string ids as dense integer indices. A dictionary is a table (kind, id, idx)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.operators.ranking import with_position
from starweave.operators.ratings import BUSINESS, USER, unpivot_by_kind, select_kind

DICTIONARY_SCHEMA = "kind string, id string, idx bigint"


def build_dictionary(df: DataFrame) -> DataFrame:
    """Index the users and the businesses in ``df``, each from 0 in id order, so that the result is deterministic."""
    return _assign_indices(unpivot_by_kind(df).distinct())


def build_new_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Return entries for the ids in ``df`` missing from the dictionary, continuing from each kind's last index."""
    new_entries = _assign_indices(
        unpivot_by_kind(df).distinct().join(dictionary, ["kind", "id"], "left_anti")
    )
    # One row per kind, so it is safe to broadcast.
    offsets = dictionary.groupBy("kind").agg(F.count("*").alias("first_free"))
    idx = F.col("idx") + F.coalesce("first_free", F.lit(0))
    return new_entries.join(F.broadcast(offsets), "kind", "left").select(
        "kind", "id", idx.alias("idx")
    )


def encode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace user_id and business_id with user_idx and business_idx. Rows with an unknown id are dropped."""
    for kind in (BUSINESS, USER):
        df = df.join(_get_entries_for_kind(dictionary, kind), f"{kind}_id").drop(
            f"{kind}_id"
        )
    return df


def decode_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add user_id and business_id by looking up user_idx and business_idx in the dictionary."""
    for kind in (USER, BUSINESS):
        df = df.join(_get_entries_for_kind(dictionary, kind), f"{kind}_idx")
    return df


def _assign_indices(ids: DataFrame) -> DataFrame:
    return with_position(ids, ["kind"], ["id"]).withColumnRenamed("position", "idx")


def _get_entries_for_kind(dictionary: DataFrame, kind: str) -> DataFrame:
    return select_kind(dictionary, kind, **{f"{kind}_idx": "idx"})
