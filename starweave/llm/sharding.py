"""Size-balanced sharding with cheap rebalancing, using only Spark SQL functions.

Each record hashes permanently to one of several thousand *virtual slots*. A small slot map assigns each slot to a
shard. Rebalancing, or changing the number of shards, updates that map and stores it as a new version, so only the
records in reassigned slots move.

Identical texts share a slot, unless their copies exceed the size of a whole shard when the first version is created;
those are salted by ``doc_id``. Duplicate rows always stay together, and a null id is hashed like any other. A null
text has the same size as an empty one. Records are never split, so one larger than a shard gets a dedicated shard.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.operators.ranking import with_position
from starweave.sources.folders import CommittableFolder

# Per-record overhead in addition to the text.
ID_BYTES = 8

_SLOT_MAP_FIELDS = {
    "version": "int",
    "n_shards": "int",
    "shard_of": "array<int>",
    "slot_bytes": "array<long>",
    "spread_texts": "array<long>",
}
_VERSION_PREFIX = "version-"


def build_manifest(docs: DataFrame) -> DataFrame:
    """Return (doc_id, size, text_crc32, text_hash) per row for shard planning. Materialize it to read texts once."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map: each virtual slot's shard, and its size in bytes when the version was created.

    ``spread_texts`` holds the hashes of the salted texts. There are fewer of them than shards in the first version.
    """

    version: int
    n_shards: int
    shard_of: list[int]
    slot_bytes: list[int]
    spread_texts: list[int]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` to documents, replacing any columns with these names. Does not shuffle."""
        return docs.withColumns(self._address(F.xxhash64("text")))

    def locate(self, manifest: DataFrame) -> DataFrame:
        """Add ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard to a manifest.

        Each shard is ordered by virtual slot, then by id with nulls first, then by text hash.
        """
        assigned = manifest.withColumns(self._address(F.col("text_hash")))
        return with_position(
            assigned, ["shard"], ["virtual_slot", "doc_id", "text_hash"]
        )

    def write(self, docs: DataFrame, path: str) -> None:
        """Write a new Parquet table partitioned by shard, with rows in the same order as ``locate``."""
        sorted_docs = self.assign(docs).orderBy(
            "shard", "virtual_slot", "doc_id", F.xxhash64("text")
        )
        sorted_docs.write.partitionBy("shard").parquet(path)

    def moved_since(self, previous: "SlotMap", docs: DataFrame) -> DataFrame:
        """Return the documents whose shard changed since ``previous``, with the ``assign`` columns and ``from_shard``."""
        previous_shard = _typed_literal(previous.shard_of, "array<int>")[
            F.col("virtual_slot")
        ]
        return (
            self.assign(docs)
            .withColumn("from_shard", previous_shard)
            .filter("shard != from_shard")
        )

    def _virtual_slot(self, text_hash: Column) -> Column:
        is_salted = text_hash.isin(self.spread_texts)
        key = F.when(
            is_salted, F.xxhash64(text_hash, F.col("doc_id").cast("string"))
        ).otherwise(text_hash)
        return F.pmod(key, F.lit(len(self.shard_of))).cast("int")

    def _address(self, text_hash: Column) -> dict[str, Column]:
        slot = self._virtual_slot(text_hash)
        return {
            "virtual_slot": slot,
            "shard": _typed_literal(self.shard_of, "array<int>")[slot],
        }


class SlotMapStore:
    """Stores slot map versions under ``path``. Supports a single writer. A version is visible only once committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        return [
            version
            for version in self._attempts()
            if self._folder(version).is_committed()
        ]

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or the latest if none is specified."""
        matching_versions = [v for v in self.versions() if version in (None, v)]
        if not matching_versions:
            raise FileNotFoundError(f"{self.path} holds no such slot map")
        return SlotMap(
            **self.spark.read.parquet(self._folder(matching_versions[-1]).path)
            .first()
            .asDict()
        )

    def balance(
        self,
        manifest: DataFrame,
        n_shards: int,
        n_slots: int = 8192,
        tolerance: float = 0.02,
    ) -> SlotMap:
        """Store and return a new version that balances the ``manifest`` of the full corpus across ``n_shards``.

        No slot moves if every shard is within ``tolerance`` of the target size. ``n_slots`` applies only to the first
        version. Empty slots (all of them, for an empty corpus) are distributed evenly. Only one value per slot is
        collected to the driver.
        """
        latest = self.load() if self.versions() else None
        n_slots = len(latest.shard_of) if latest else n_slots
        if not 1 <= n_shards <= n_slots:
            raise ValueError(f"{n_slots} virtual slots cannot fill {n_shards} shards")
        latest = latest or SlotMap(
            -1, 0, [-1] * n_slots, [], _find_oversized_text_hashes(manifest, n_shards)
        )
        bytes_by_slot = dict(
            manifest.groupBy(latest._virtual_slot(F.col("text_hash")))
            .agg(F.sum("size"))
            .collect()
        )
        slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]
        new_map = replace(
            latest,
            version=max(self._attempts(), default=-1) + 1,
            n_shards=n_shards,
            shard_of=rebalance_slots(latest.shard_of, slot_bytes, n_shards, tolerance),
            slot_bytes=slot_bytes,
        )
        columns = [
            _typed_literal(value, _SLOT_MAP_FIELDS[name]).alias(name)
            for name, value in asdict(new_map).items()
        ]
        folder = self._folder(new_map.version)
        self.spark.range(1, numPartitions=1).select(columns).write.parquet(folder.path)
        folder.commit()
        return new_map

    def _attempts(self) -> list[int]:
        names = CommittableFolder(self.spark, self.path).children()
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        )

    def _folder(self, version: int) -> CommittableFolder:
        return CommittableFolder(self.spark, f"{self.path}/{_VERSION_PREFIX}{version}")


def rebalance_slots(
    shard_of: Sequence[int], slot_bytes: Sequence[int], n_shards: int, tolerance: float
) -> list[int]:
    """Reassign slots so that the ``n_shards`` shards have similar sizes. Slots on any other shard must move.

    Slots are placed greedily, largest first. A slot stays on its shard if there is capacity. Otherwise it moves to
    the shard where it fits and displaces the fewest existing bytes, falling back to the least loaded shard.
    """
    shards = range(n_shards)
    new_shard_of = list(shard_of)
    pending_bytes, placed_bytes = Counter(), Counter()
    for shard, size in zip(shard_of, slot_bytes):
        pending_bytes[shard] += size
    target_bytes = _target_shard_bytes(slot_bytes, n_shards)
    if set(shard_of) == set(shards) and all(
        abs(size - target_bytes) <= tolerance * target_bytes
        for size in pending_bytes.values()
    ):
        return new_shard_of

    slot_counts = Counter()
    for slot in sorted(range(len(new_shard_of)), key=lambda slot: -slot_bytes[slot]):
        size, assigned_shard = slot_bytes[slot], shard_of[slot]
        pending_bytes[assigned_shard] -= size
        if not size:
            if assigned_shard not in shards or slot_counts[
                assigned_shard
            ] * n_shards >= len(new_shard_of):
                assigned_shard = min(shards, key=slot_counts.__getitem__)
        elif assigned_shard not in shards or placed_bytes[assigned_shard] + size > max(
            target_bytes, size
        ):
            candidates = [
                shard
                for shard in shards
                if placed_bytes[shard] + size <= max(target_bytes, size)
            ]
            least_loaded = min(shards, key=placed_bytes.__getitem__)
            assigned_shard = min(
                candidates,
                key=lambda shard: placed_bytes[shard] + pending_bytes[shard],
                default=least_loaded,
            )
        new_shard_of[slot] = assigned_shard
        placed_bytes[assigned_shard] += size
        slot_counts[assigned_shard] += 1
    return new_shard_of


def _target_shard_bytes(slot_bytes: Sequence[int], n_shards: int) -> float:
    """Return the target bytes per shard, after giving each oversized slot a dedicated shard."""
    remaining_bytes = sum(slot_bytes)
    for size in sorted(slot_bytes, reverse=True):
        if size * n_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        n_shards = n_shards - 1
    return remaining_bytes / n_shards


def _find_oversized_text_hashes(manifest: DataFrame, n_shards: int) -> list[int]:
    avg_shard_bytes = manifest.agg(F.sum("size") / n_shards).scalar()
    sizes_by_hash = manifest.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return sorted(
        row.text_hash
        for row in sizes_by_hash.filter(F.col("size") > avg_shard_bytes).collect()
    )


def _typed_literal(value: int | Sequence[int], data_type: str) -> Column:
    """Build a typed literal as a single SQL expression, since ``lit`` would make one JVM call per list element."""
    sql = (
        str(value) if isinstance(value, int) else f"array({', '.join(map(str, value))})"
    )
    return F.expr(sql).cast(data_type)
