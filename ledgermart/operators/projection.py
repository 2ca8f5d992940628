"""Declarative casting of raw string columns: rename, parse and optionally validate."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """Mapping from a string column to a typed column. ``read`` returns null if parsing fails.

    A parse failure is an error in a ``checked`` field; otherwise the value is treated as unknown.
    """

    source: str
    name: str
    read: Callable[[Column], Column]
    checked: bool = False

    def value(self, raw: DataFrame) -> Column:
        """Return the expression that parses this field from ``raw``."""
        return _field_expression(self, raw.sparkSession.sparkContext)

    def is_unreadable(self, raw: DataFrame) -> Column:
        """Return whether the source value in ``raw`` is non-null but fails to parse."""
        return F.col(self.source).isNotNull() & self.value(raw).isNull()


@lru_cache(maxsize=512)
def _field_expression(field: Field, context: SparkContext) -> Column:
    """Build the parse expression, cached per Spark context since it takes hundreds of JVM calls."""
    value = field.read(F.col(field.source))
    # Spark generates a separate method for a repeated subexpression. Without the repetition, the
    # checked fields' long parsers share one method, which can grow too large for the JVM to compile.
    return F.coalesce(value, value) if field.checked else value


def cast_fields(
    raw: DataFrame,
    fields: Sequence[Field],
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns followed by the typed fields, preserving all rows.

    In strict mode, an unparseable value in a checked field fails the job that evaluates it.
    """

    def cast_field(field: Field) -> Column:
        value = field.value(raw)
        if strict and field.checked:
            raw_value = F.col(field.source)
            error = F.raise_error(
                F.concat(F.lit(f"Unreadable {field.source}: "), raw_value)
            )
            value = F.coalesce(value, F.when(raw_value.isNotNull(), error))
        return value.alias(field.name)

    return raw.select(*keep, *map(cast_field, fields))


def find_cast_failures(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return ``(column_name, row_id, raw_value)`` for every value that would fail in strict mode.

    ``row_id`` is the raw string value of the first field.
    """
    invalid_values = {
        field.source: F.when(field.is_unreadable(raw), F.col(field.source))
        for field in fields
        if field.checked
    }
    exploded_values = F.posexplode(F.array(*invalid_values)).alias(
        "position", "raw_value"
    )
    column_name = F.lit(list(invalid_values))[F.col("position")]
    return (
        raw.withColumns({"row_id": F.col(fields[0].source), **invalid_values})
        .select("row_id", exploded_values)
        .dropna(subset="raw_value")
        .select(column_name.alias("column_name"), "row_id", "raw_value")
    )


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters on ``columns`` from being pushed down. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse each string several times. Filters on a generator's output cannot be pushed below it.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
