"""Small helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def sum_of(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, columns)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def clip_symmetric(value: ColumnOrName, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, replacing null with 0."""
    return F.greatest(
        F.least(F.coalesce(value, F.lit(0.0)), F.lit(limit)), F.lit(-limit)
    )


def bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``index`` modulo 64 set."""
    shift = F.pmod(index, F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), shift)


def explode_labelled_rows(
    label_col: str, rows: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Return a generator expression that explodes each input row into one row per ``rows`` entry.

    The entry's key is stored in ``label_col``, and its values become the named output columns.
    """
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(col.alias(name) for name, col in columns.items())
        )
        for key, columns in rows.items()
    ]
    return F.inline(F.array(*structs))
