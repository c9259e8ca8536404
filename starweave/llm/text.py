"""Array views of texts, for the steps that run inside tasks.

Texts are handled a slice of about a megabyte at a time. A text is never cut, so the memory of a task follows
its longest document and not its partition.
"""

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

# An odd multiplier for polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def map_texts(
    text: Column,
    compute: Callable[[list[bytes]], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column of type ``returns``, which ``compute`` fills from lists of UTF-8 texts. Null arrives as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch).fill_null(0).to_numpy() + 1)
            cuts = [0, *(np.flatnonzero(np.diff(ends // slice_bytes)) + 1), len(batch)]
            for start, stop in zip(cuts, cuts[1:]):
                yield compute([value or b"" for value in batch[start:stop].to_pylist()])

    # Without the mark, the optimiser copies the call into every filter and join that uses its result.
    return F.arrow_udf(run, returns).asNondeterministic()(text.cast("binary"))


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, owners: np.ndarray, count: int) -> pa.ListArray:
    """``count`` lists; each value goes to the list that its entry in the ascending ``owners`` names."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), values
    )


def totals(
    owners: np.ndarray, count: int, values: np.ndarray | None = None
) -> np.ndarray:
    """The sum of the whole numbers ``values`` for each of ``count`` owners, or else how often each occurs."""
    return np.bincount(owners, values, count).astype(np.int64)


def max_per_group(owners: np.ndarray, count: int, values: np.ndarray) -> np.ndarray:
    """The largest of the whole numbers ``values`` for each of ``count`` owners, and 0 at least."""
    largest = np.zeros(count, np.int64)
    np.maximum.at(largest, owners, values)
    return largest


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of true values starts, and where it ends (exclusive)."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit numbers in which every bit depends on all others."""
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (30, 27)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any stretches of one array in constant time each. Equal content hashes alike in any array."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers(_HASH_BASE, len(values)) * values, out=self._sums[1:])
        self._undo = self._powers(pow(_HASH_BASE, -1, 1 << 64), len(values))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._undo[starts])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))


class CodePointBuffer:
    """Texts as one array of code points, each text followed by a line break. Invalid UTF-8 reads as U+FFFD."""

    def __init__(self, texts: list[bytes]):
        decoded = [text.decode(errors="replace") + "\n" for text in texts]
        self.count = len(texts)
        self.codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        self.bounds = np.cumsum([0, *map(len, decoded)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], object], dtype=bool) -> np.ndarray:
        """``function`` of every character. It is called once per distinct character."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [function(chr(code)) for code in self._alphabet]
        return table[self.codes]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that each of the ascending ``positions`` lies in."""
        return np.repeat(
            np.arange(self.count), np.diff(np.searchsorted(positions, self.bounds))
        )

    def caseless_hashes(self) -> SpanHasher:
        return SpanHasher(self.map(lowercase_code_point, np.uint64))


def lowercase_code_point(character: str) -> int:
    return ord(character.lower()[0])


def is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"
