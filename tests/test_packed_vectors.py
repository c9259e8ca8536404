"""Tests for the packed encoding used to shuffle short vectors."""

import pytest

from starweave.operators.holders import HolderIndex, IndexLimits, _unpack_entries
from tests.support import create_dataframe

VECTORS_SCHEMA = (
    "entity bigint, token bigint, value double, size bigint, token_size bigint"
)


@pytest.mark.parametrize(
    ("stride", "number"), [(1, "int"), (2**33 + 1, "int"), (2**33 + 2**25, "bigint")]
)
def test_each_entry_packs_losslessly_into_one_integer(spark, stride, number):
    values = {
        n_distinct: [(i % n_distinct - 2) / 3 for i in range(40)]
        for n_distinct in (1, 15, 16, 40)
    }
    rows = [
        (entity, i * stride, value, 40, 4)
        for entity in values
        for i, value in enumerate(values[entity])
    ]
    index = HolderIndex.build(
        create_dataframe(spark, rows, VECTORS_SCHEMA), IndexLimits(broadcast_entries=0)
    )
    assert dict(index.packed.dtypes)["entries"] == f"array<{number}>"
    assert {row.entity: len(row.choices) for row in index.packed.collect()} == {
        1: 1,
        15: 15,
        16: 40,
        40: 40,
    }
    assert {
        row.entity_1: row.values_1
        for row in _unpack_entries(index._packed_as(1), 1).collect()
    } == values
