"""Reports on the star schema and the ledger.

Each report pre-aggregates the ledger. Window functions then run over days or months rather than
an account's individual postings, so partition sizes are bounded by the calendar.
"""
