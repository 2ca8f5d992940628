"""Infer cleaning rules and data tests from the tables' raw string values alone.

The tables are scanned once to count rows per column and value, and every rule is evaluated against
those counts. A rule is proposed if nearly all rows satisfy it, and is reported with the number of
violating rows, since those are what the test would catch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.dates import yymmdd_to_date
from ledgermart.functions.numbers import parse_double, read_id, is_integer_string
from ledgermart.functions.text import trim_text
from ledgermart.operators.projection import union_all
from ledgermart.quality.profiling import unpivot_cells, list_columns
from ledgermart.sources.scratch import checkpoint, materialize

# Common null placeholders, in lower case.
PLACEHOLDERS = ("", "-", "?", "n/a", "none", "null", "unknown")

# Minimum fraction of rows for a value to count as a code; this also bounds a code list's length.
_MIN_CODE_SHARE = 0.002
# Infer an integer type only if this fraction of the numbers are integers; a cast would lose the rest.
_MIN_INTEGER_SHARE = 0.99
# Treat zero as a placeholder if it is this frequent and all other numbers are at least this large.
_MIN_ZERO_SHARE = 0.01
_MIN_IDENTIFIER = 100_000


def propose_rules(
    tables: Mapping[str, DataFrame], min_confidence: float = 0.9
) -> DataFrame:
    """Return one row per proposed rule, with its column, ``argument`` and supporting row counts.

    Cleaning rules are ``trim``, ``null_if`` (a placeholder), ``spell_as`` (a code with inconsistent
    casing) and ``type``. Tests are ``not_null``, ``unique``, ``accepted_values`` and
    ``relationships``; additional candidate keys and parents, which are likely coincidental, are
    listed as ``also_unique`` and ``also_within``. ``affected_rows`` is how many of the
    ``checked_rows`` would be changed by the cleaning rule or fail the test.
    """
    counts = materialize(_value_counts(tables), "value-counts")
    column_lookup = list_columns(tables)
    # One row per column, so this is always small enough to broadcast.
    statistics = column_lookup.join(
        _column_statistics(counts, min_confidence), "column_no"
    )
    profiles = checkpoint(_flag_key_columns(statistics))
    value_counts = counts.join(F.broadcast(profiles), "column_no").filter(
        F.col("value").isNotNull()
    )

    key_rule = F.when(F.col("is_key"), "unique").otherwise("also_unique")
    expectations = union_all(
        [
            _build_rule_proposal(
                profiles,
                "not_null",
                None,
                "row_count",
                F.col("row_count") - F.col("filled"),
            ),
            _build_rule_proposal(
                profiles, "type", F.col("type"), "filled", F.col("mistyped")
            ),
            _build_rule_proposal(
                profiles.filter("is_distinct"),
                key_rule,
                None,
                "filled",
                F.col("surplus"),
            ),
            _propose_code_lists(value_counts),
            _propose_relationships(value_counts),
        ]
    )
    checked = F.col("checked_rows")
    affected = F.col("affected_rows")
    proposals = union_all(
        [
            expectations.filter(
                (checked > 0) & (checked - affected >= min_confidence * checked)
            ),
            _build_rule_proposal(
                profiles.filter("padded > 0"),
                "trim",
                None,
                "row_count",
                F.col("padded"),
            ),
            _propose_null_if_rules(value_counts),
            _propose_spelling_rules(value_counts),
        ]
    )
    return column_lookup.join(proposals, "column_no").drop("column_no")


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per column and trimmed value, and try parsing each value as each candidate type."""
    value = F.col("value")
    trimmed_df = unpivot_cells(tables).withColumns(
        {"text": value, "value": trim_text(value)}
    )
    counts = trimmed_df.groupBy("column_no", "value").agg(
        F.count("*").alias("occurrences"),
        F.count_if((value != F.col("text")) & (value != "")).alias(
            "padded_occurrences"
        ),
    )
    return counts.withColumns(
        {
            "is_filled": F.coalesce(~F.lower(value).isin(*PLACEHOLDERS), F.lit(False)),
            "integer": F.when(is_integer_string(value), read_id(value)),
            "number": parse_double(value),
            "is_date": F.when(
                value.rlike(r"\A\d{6}\z"), yymmdd_to_date(value)
            ).isNotNull(),
        }
    )


def _column_statistics(value_counts: DataFrame, min_confidence: float) -> DataFrame:
    def count_rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("occurrences"))), F.lit(0))

    number = F.col("number")
    populated_count = count_rows(F.col("is_filled"))
    # Ordered from narrowest to widest; the first type that parses enough values is selected.
    parsed_counts = {
        "date": count_rows(F.col("is_date")),
        "integer": count_rows(F.col("integer").isNotNull()),
        "decimal": count_rows(number.isNotNull()),
        "text": populated_count,
    }
    type_matches = {
        name: count >= min_confidence * populated_count
        for name, count in parsed_counts.items()
    }
    type_matches["integer"] &= (
        parsed_counts["integer"] >= _MIN_INTEGER_SHARE * parsed_counts["decimal"]
    )
    data_type = F.coalesce(
        *[F.when(type_matches[name], name) for name in parsed_counts]
    )
    distinct_count = F.count_if("is_filled")
    return value_counts.groupBy("column_no").agg(
        F.sum("occurrences").alias("row_count"),
        populated_count.alias("filled"),
        F.sum("padded_occurrences").alias("padded"),
        data_type.alias("type"),
        F.coalesce(
            *[
                F.when(type_matches[n], populated_count - parsed_counts[n])
                for n in parsed_counts
            ]
        ).alias("mistyped"),
        (populated_count - distinct_count).alias("surplus"),
        distinct_count.alias("distinct_values"),
        (
            (data_type == "integer")
            & (distinct_count >= min_confidence * populated_count)
        ).alias("is_distinct"),
        (
            (count_rows(number == 0) >= _MIN_ZERO_SHARE * populated_count)
            & (F.min(F.when(number != 0, F.abs(number))) >= _MIN_IDENTIFIER)
        ).alias("zero_is_placeholder"),
    )


def _flag_key_columns(statistics: DataFrame) -> DataFrame:
    """Set ``is_key`` on each table's first candidate key; later ones are assumed coincidental."""
    candidate = F.when(F.col("is_distinct"), F.col("column_no"))
    key_column_no = F.min(candidate).over(Window.partitionBy("table_name"))
    return statistics.withColumn("is_key", F.col("column_no").eqNullSafe(key_column_no))


def _build_rule_proposal(
    df: DataFrame,
    rule: Column | str,
    argument: Column | None,
    checked_rows_column: str,
    affected_rows: Column,
) -> DataFrame:
    return df.select(
        "column_no",
        F.lit(rule).alias("rule"),
        F.lit(argument).cast("string").alias("argument"),
        F.col(checked_rows_column).alias("checked_rows"),
        affected_rows.alias("affected_rows"),
    )


def _propose_null_if_rules(value_counts: DataFrame) -> DataFrame:
    is_zero = F.col("zero_is_placeholder") & (F.col("number") == 0)
    placeholder = F.when(is_zero, "0").otherwise(F.lower("value")).alias("placeholder")
    placeholder_counts = (
        value_counts.filter(~F.col("is_filled") | is_zero)
        .groupBy("column_no", "row_count", placeholder)
        .agg(F.sum("occurrences").alias("affected"))
    )
    return _build_rule_proposal(
        placeholder_counts,
        "null_if",
        F.col("placeholder"),
        "row_count",
        F.col("affected"),
    )


def _is_common() -> Column:
    return F.col("occurrences") >= F.greatest(
        _MIN_CODE_SHARE * F.col("filled"), F.lit(3)
    )


def _filter_text_values(value_counts: DataFrame) -> DataFrame:
    return value_counts.filter((F.col("type") == "text") & F.col("is_filled"))


def _propose_spelling_rules(value_counts: DataFrame) -> DataFrame:
    """Propose ``spell_as`` rules for rare values that differ from a common one only in case."""
    case_variants = _filter_text_values(value_counts).groupBy(
        "column_no", "filled", F.upper("value")
    )
    corrections = case_variants.agg(
        F.min(F.when(_is_common(), F.col("value"))).alias("code"),
        F.sum(F.when(~_is_common(), F.col("occurrences"))).alias("misspelt"),
    )
    return _build_rule_proposal(
        corrections.dropna(), "spell_as", F.col("code"), "filled", F.col("misspelt")
    )


def _propose_code_lists(value_counts: DataFrame) -> DataFrame:
    """Propose frequent text values as ``accepted_values``. ``_MIN_CODE_SHARE`` bounds each list."""
    code_lists = (
        _filter_text_values(value_counts)
        .filter(_is_common())
        .groupBy("column_no", "filled")
        .agg(
            F.collect_list("value").alias("codes"), F.sum("occurrences").alias("listed")
        )
    )
    unlisted_count = F.col("filled") - F.col("listed")
    return _build_rule_proposal(
        code_lists,
        "accepted_values",
        F.to_json(F.sort_array("codes")),
        "filled",
        unlisted_count,
    )


def _propose_relationships(value_counts: DataFrame) -> DataFrame:
    """Propose foreign keys for each integer column, ranked by the number of matching rows.

    Each table has at most one key, so a value joins to at most one row per table.
    """
    group_columns = [
        "column_no",
        "table_name",
        "column_name",
        "filled",
        "distinct_values",
        "is_key",
    ]
    integer_counts = (
        value_counts.filter((F.col("type") == "integer") & F.col("integer").isNotNull())
        .groupBy(*group_columns, "integer")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    parent_keys = integer_counts.filter("is_key").select(
        "integer",
        F.col("table_name").alias("parent"),
        F.col("column_name").alias("key"),
        F.col("distinct_values").alias("key_values"),
    )
    overlaps = (
        integer_counts.join(parent_keys, "integer")
        .filter(F.col("table_name") != F.col("parent"))
        .groupBy("column_no", "column_name", "filled", "parent", "key", "key_values")
        .agg(F.sum("occurrences").alias("matched"), F.count("*").alias("keys_used"))
    )
    # Small integers match any dense id range, so also require the same name or high key coverage.
    covers_half = 2 * F.col("keys_used") >= F.col("key_values")
    is_plausible = (F.col("column_name") == F.col("key")) | covers_half
    rank = F.row_number().over(
        Window.partitionBy("column_no").orderBy(F.desc("matched"), "parent")
    )
    rule = F.when(rank == 1, "relationships").otherwise("also_within")
    target = F.concat_ws(".", "parent", "key")
    unmatched_count = F.col("filled") - F.col("matched")
    return _build_rule_proposal(
        overlaps.filter(is_plausible), rule, target, "filled", unmatched_count
    )
