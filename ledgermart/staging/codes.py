"""The bank's code constants and the lookup that maps codes to labels and directions."""

from collections import Counter, defaultdict
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgermart.functions.measures import signed_amount
from ledgermart.functions.text import sql_literal
from ledgermart.operators.projection import union_labelled
from ledgermart.sources.lookups import LOOKUP_TABLES

# Transaction types: credit, debit and counter withdrawal.
TRANSACTION_TYPES = ("PRIJEM", "VYDAJ", "VYBER")
# Statement frequency labels.
MONTHLY, WEEKLY, AFTER_TRANSACTION = FREQUENCY_NAMES = (
    "Monthly",
    "Weekly",
    "After Transaction",
)
# Cash withdrawal operations: at the counter and by card.
CASH_OPERATIONS = ("VYBER", "VYBER KARTOU")
# Operation code for a transfer to another bank.
OUTGOING_TRANSFER = "PREVOD NA UCET"
# Purpose codes for bank-initiated postings and for recurring customer payments.
INTEREST, PENALTY_INTEREST, SERVICE_FEE = BANK_PURPOSES = (
    "UROK",
    "SANKC. UROK",
    "SLUZBY",
)
HOUSEHOLD, INSURANCE, LOAN_INSTALMENT = PAYMENT_PURPOSES = ("SIPO", "POJISTNE", "UVER")
# Loan statuses: repaid (A) or performing (C), and defaulted (B) or delinquent (D).
GOOD_LOAN_STATUSES = ("A", "C")
TROUBLED_LOAN_STATUSES = ("B", "D")

# Fallback label and direction for codes missing from the lookup.
UNKNOWN_NAME = "Unknown"
UNKNOWN_DIRECTION = "UNKNOWN"

# A larger table is a dimension, not a code lookup, and is rejected without being fully collected.
MAX_CODES = 100_000


class DuplicateCodesError(ValueError):
    """Raised when a code is duplicated within its list, making its label or direction ambiguous."""

    def __init__(self, codes: list[tuple[str, str]]):
        super().__init__(
            f"Repeated codes: {', '.join(' '.join(code) for code in codes)}"
        )
        self.codes = codes


class CodeBook:
    """A lookup table of ``(code_list, code, name, direction)`` with one row per list and code.

    Entries are inlined into the query as CASE expressions to avoid a join against the ledger.
    """

    def __init__(self, lookup_df: DataFrame):
        self.table = lookup_df

    @classmethod
    def from_lists(cls, read_list: Callable[[str], DataFrame]) -> "CodeBook":
        """Union the four code lists, reading each by name with ``read_list``."""
        return cls(
            union_labelled(
                {name: read_list(name) for name in LOOKUP_TABLES}, "code_list"
            )
        )

    def with_name(
        self,
        df: DataFrame,
        code_list: str,
        code_col: str,
        output_col: str,
        default: str | None = None,
    ) -> DataFrame:
        """Add the label for ``code_col`` as ``output_col``. Matching is exact."""
        return self._decode(df, code_list, code_col, "name", output_col, default)

    def with_direction(self, df: DataFrame, default: str | None = None) -> DataFrame:
        """Add the ``direction`` of each row's transaction type."""
        code_col = "transaction_type_code"
        return self._decode(df, "type", code_col, "direction", "direction", default)

    def with_signed_amount(self, trans_df: DataFrame) -> DataFrame:
        """Add ``signed_amount``, which is null where the type has no known direction."""
        signed = signed_amount(F.col("direction"), F.col("amount"))
        return (
            self.with_direction(trans_df)
            .withColumn("signed_amount", signed)
            .drop("direction")
        )

    @cached_property
    def entries(self) -> list[Row]:
        """The collected rows. Raises ``DuplicateCodesError`` on duplicates, even identical ones."""
        entries = self.table.take(MAX_CODES + 1)
        if len(entries) > MAX_CODES:
            raise ValueError(f"A code book cannot have more than {MAX_CODES} entries.")
        code_counts = Counter(
            (row.code_list, row.code) for row in entries if row.code is not None
        )
        if duplicates := sorted(
            code for code, count in code_counts.items() if count > 1
        ):
            raise DuplicateCodesError(duplicates)
        return entries

    def _decode(
        self,
        df: DataFrame,
        code_list: str,
        code_col: str,
        attribute: str,
        output_col: str,
        default: str | None,
    ) -> DataFrame:
        # Use one IN predicate per value, so a direction takes a few set lookups at any list size.
        codes_by_value = defaultdict(list)
        for entry in self.entries:
            if entry.code_list == code_list and None not in (
                entry.code,
                entry[attribute],
            ):
                codes_by_value[sql_literal(entry[attribute])].append(
                    sql_literal(entry.code)
                )
        in_lists = {value: ", ".join(codes) for value, codes in codes_by_value.items()}
        when_clauses = " ".join(
            f"WHEN `{code_col}` IN ({in_lists[value]}) THEN {value}"
            for value in in_lists
        )
        case_exprs = [F.expr(f"CASE {when_clauses} END")] if when_clauses else []
        return df.withColumn(
            output_col, F.coalesce(*case_exprs, F.lit(default).cast("string"))
        )
