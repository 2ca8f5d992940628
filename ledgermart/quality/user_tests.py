"""User-defined data tests that gate a build alongside the standard ones.

A test returns the rows that violate it. It is either a function whose parameters are named after
its input tables, or a SQL query over those tables. It runs in the quality gate of the most
downstream layer that it reads::

    def known_partner_banks(stg_trans):
        return stg_trans.where("length(partner_bank_code) <> 2")

    DailyBuild(warehouse, delivery, user_tests=[UserTest.of(known_partner_banks)]).run()
"""

import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermart.concurrency import map_concurrently
from ledgermart.marts.star import MART_KEYS
from ledgermart.sources import files
from ledgermart.sources.tables import RAW_COLUMNS
from ledgermart.staging.models import MODELLED_TABLES

# The tables that a test may read, mapped to their layers, in build order.
_LAYER_BY_TABLE = {
    **{f"raw_{name}": "raw" for name in RAW_COLUMNS},
    **{f"stg_{name}": "staging" for name in MODELLED_TABLES},
    **dict.fromkeys(MART_KEYS, "warehouse"),
}
_COMMENT_OR_LITERAL_PATTERN = re.compile(
    r"--[^\n]*|/\*.*?\*/|'(?:[^'\\]|\\.)*'", re.DOTALL
)


@dataclass(frozen=True)
class UserTest:
    """A named test whose function takes ``tables`` as keyword arguments and returns violating rows."""

    name: str
    tables: tuple[str, ...]
    violations: Callable[..., DataFrame]

    def __post_init__(self):
        if not self.tables or not set(self.tables) <= set(_LAYER_BY_TABLE):
            raise ValueError(
                f"The test {self.name} must read some of: {', '.join(_LAYER_BY_TABLE)}"
            )

    @classmethod
    def of(cls, function: Callable[..., DataFrame]) -> "UserTest":
        """Create a test from a function whose required parameters name the input tables."""
        parameters = inspect.signature(function).parameters.values()
        table_names = tuple(
            param.name for param in parameters if param.default is param.empty
        )
        return cls(function.__name__, table_names, function)

    @classmethod
    def from_sql(cls, name: str, query: str) -> "UserTest":
        """Create a test from a Spark SQL query."""
        tokens = set(
            re.findall(r"\w+", _COMMENT_OR_LITERAL_PATTERN.sub(" ", query).lower())
        )
        escaped_query = (
            query.rstrip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )

        def find_violations(**tables: DataFrame) -> DataFrame:
            ctes = ", ".join(
                f"{table} AS (SELECT * FROM {{{table}}})" for table in tables
            )
            spark = next(iter(tables.values())).sparkSession
            return spark.sql(
                f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **tables
            )

        return cls(
            name,
            tuple(table for table in _LAYER_BY_TABLE if table in tokens),
            find_violations,
        )

    @property
    def layer(self) -> str:
        """The most downstream layer that the test reads."""
        return [
            layer for table, layer in _LAYER_BY_TABLE.items() if table in self.tables
        ][-1]


def read_sql_tests(spark: SparkSession, folder: str) -> list[UserTest]:
    """Load one test per ``.sql`` file in a folder, named after the file."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"Missing folder of tests: {folder}")
    return [
        UserTest.from_sql(
            file_name.removesuffix(".sql"),
            files.read_text(spark, f"{folder}/{file_name}"),
        )
        for file_name in files.list_names(spark, folder)
        if file_name.endswith(".sql")
    ]


def count_violations(
    spark: SparkSession, tests: Sequence[UserTest], tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return the number of violating rows, keyed by test name."""

    def run_test(test: UserTest) -> int:
        return test.violations(**{name: tables[name] for name in test.tables}).count()

    return {
        test.name: count
        for test, count in map_concurrently(spark, run_test, tests).items()
    }
