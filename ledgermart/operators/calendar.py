"""Date spine and calendar generation."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.dates import date_key


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``date_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    if end <= start:
        raise ValueError(f"The calendar must end after it starts: {start} to {end}")
    offsets = spark.range((end - start).days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day")
    )


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by a warehouse."""

    first_day: date
    last_day: date

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one ``date_day`` row per calendar day."""
        return date_spine(spark, self.first_day, self.last_day + timedelta(days=1))

    def covers(self, day: Column) -> Column:
        """Return whether ``day`` falls within the calendar."""
        return day.between(self.first_day, self.last_day)

    def key(self, day: Column) -> Column:
        """Compute the date dimension key without a join; null for dates outside the calendar."""
        return F.when(self.covers(day), date_key(day))
