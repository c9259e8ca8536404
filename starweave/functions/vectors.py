"""Operations on short dense vectors in array columns, unrolled per component to allow Spark code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    return F.expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))


def length(vector: str, rank: int) -> Column:
    return F.sqrt(dot(vector, vector, rank))


def l2_normalize(vector: str, rank: int) -> Column:
    """Scale ``vector`` to unit L2 norm. A zero vector is returned unchanged."""
    norm = F.coalesce(F.nullifzero(length(vector, rank)), F.lit(1.0))
    return F.array(*[F.col(vector)[i] / norm for i in range(rank)])


def component_columns(vector: str, rank: int, prefix: str = "") -> list[Column]:
    """Return one column per component, named ``<prefix>f1``, ``<prefix>f2`` and so on."""
    return [F.col(vector)[i].alias(f"{prefix}f{i + 1}") for i in range(rank)]
