"""The bank's four default code lookups, used when a delivery does not include its own."""

from pyspark.sql import DataFrame, SparkSession

from ledgermart.sources.tables import create_small_table, text_schema

# Maps each code list to its lookup table name.
LOOKUP_TABLES = {
    "type": "transaction_type_lookup",
    "operation": "operation_lookup",
    "k_symbol": "k_symbol_lookup",
    "frequency": "statement_frequency_lookup",
}

# The bank's Czech codes with their English labels and, for types, the credit/debit direction.
STANDARD_CODES = {
    "type": [
        ("PRIJEM", "Credit", "CREDIT"),
        ("VYDAJ", "Debit", "DEBIT"),
        ("VYBER", "Cash Withdrawal", "DEBIT"),
    ],
    "operation": [
        ("VKLAD", "Cash Deposit"),
        ("VYBER", "Cash Withdrawal"),
        ("VYBER KARTOU", "Card Withdrawal"),
        ("PREVOD Z UCTU", "Collection from Another Bank"),
        ("PREVOD NA UCET", "Remittance to Another Bank"),
        ("N/A", "Not specified"),
    ],
    "k_symbol": [
        ("UROK", "Interest Credited"),
        ("SANKC. UROK", "Penalty Interest (Negative Balance)"),
        ("SLUZBY", "Statement Fee"),
        ("SIPO", "Household Payment"),
        ("DUCHOD", "Old-age Pension"),
        ("POJISTNE", "Insurance Payment"),
        ("UVER", "Loan Payment"),
        ("N/A", "Not specified"),
    ],
    "frequency": [
        ("POPLATEK MESICNE", "Monthly"),
        ("POPLATEK TYDNE", "Weekly"),
        ("POPLATEK PO OBRATU", "After Transaction"),
    ],
}


def lookup_columns(code_list: str) -> list[str]:
    """Return the column names of a code list. Only the ``type`` list has a direction."""
    return ["code", "name", "direction"] if code_list == "type" else ["code", "name"]


def standard_lookup(spark: SparkSession, code_list: str) -> DataFrame:
    """Return a standard code list as a DataFrame."""
    return create_small_table(
        spark, STANDARD_CODES[code_list], text_schema(lookup_columns(code_list))
    )
