"""Data profiling of the raw string columns, used to inform the cleaning rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.dates import yymmdd_to_date
from ledgermart.functions.measures import distinct_sketch
from ledgermart.functions.text import clean_code, trim_text
from ledgermart.marts.dimensions import PROFILE_CODES
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import union_all
from ledgermart.sources.scratch import checkpoint
from ledgermart.sources.tables import create_small_table

# The raw columns that hold dates.
DATE_COLUMNS = ("date", "issued")


def column_names(tables: Mapping[str, DataFrame]) -> list[tuple[str, str]]:
    """Return all ``(table, column)`` name pairs. A pair's index in the list is its ``column_no``."""
    return [(name, column) for name, df in tables.items() for column in df.columns]


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(column_no, table_name, column_name)`` for every column."""
    spark = next(iter(tables.values())).sparkSession
    rows = [(column_no, *name) for column_no, name in enumerate(column_names(tables))]
    return create_small_table(
        spark, rows, "column_no int, table_name string, column_name string"
    )


def unpivot_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the tables to ``(column_no, value)`` so one aggregation can profile all columns."""
    parts, offset = [], 0
    for df in tables.values():
        exploded_df = df.select(
            F.posexplode(F.array(*df.columns)).alias("position", "value")
        )
        parts.append(
            exploded_df.selectExpr(f"position + {offset} AS column_no", "value")
        )
        offset += len(df.columns)
    return union_all(parts)


def profile_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each string column's missing values, padding, sentinels, max length and invalid dates."""
    value, trimmed = F.col("value"), F.col("trimmed")
    date_columns = [
        n for n, (_, name) in enumerate(column_names(tables)) if name in DATE_COLUMNS
    ]
    expects_date = F.col("column_no").isin(date_columns) & value.isNotNull()
    metrics = {
        "row_count": F.count("*"),
        "nulls": F.count_if(value.isNull()),
        "blanks": F.count_if(trimmed == ""),
        "padded": F.count_if((trimmed != "") & (trimmed != value)),
        "question_marks": F.count_if(trimmed == "?"),
        "zeros": F.count_if(trimmed.isin("0", "0.0")),
        "max_length": F.max(F.length(value)),
        "bad_dates": F.count_if(expects_date & yymmdd_to_date(value).isNull()),
    }
    profile = _aggregate_per_column(
        tables, unpivot_cells(tables).withColumn("trimmed", trim_text(value)), metrics
    )
    profile = profile.fillna(0, [name for name in metrics if name != "max_length"])
    bad_dates = F.when(F.col("column_name").isin(*DATE_COLUMNS), F.col("bad_dates"))
    return profile.withColumn("bad_dates", bad_dates)


def approx_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and approximate distinct count of each string column."""
    metrics = {
        "non_null_values": F.count("value"),
        "distinct_values": F.hll_sketch_estimate(distinct_sketch(F.col("value"))),
    }
    return _aggregate_per_column(tables, unpivot_cells(tables), metrics).fillna(0)


def profile_code_combinations(raw_trans: DataFrame) -> DataFrame:
    """Return row counts for each raw code combination and for its cleaned form."""
    raw_groups = raw_trans.groupBy(
        *[F.col(name).alias(f"raw_{name}") for name in PROFILE_CODES]
    )
    cleaned_codes = {
        code: clean_code(F.col(f"raw_{name}")) for name, code in PROFILE_CODES.items()
    }
    combinations = checkpoint(
        raw_groups.agg(F.count("*").alias("row_count")).withColumns(cleaned_codes)
    )
    cleaned_counts = combinations.groupBy(*cleaned_codes).agg(
        F.sum("row_count").alias("cleaned_row_count")
    )
    return lookup_join(combinations, cleaned_counts, list(cleaned_codes)).select(
        *[f"raw_{name}" for name in PROFILE_CODES],
        *cleaned_codes,
        "row_count",
        "cleaned_row_count",
    )


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], cells: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute the aggregates for every column. They are null for the columns of an empty table."""
    statistics = cells.groupBy("column_no").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return list_columns(tables).join(statistics, "column_no", "left").drop("column_no")
