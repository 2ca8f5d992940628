"""Small bank datasets for the tests. All values, including the corrupted text, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgermart.sources.tables import RAW_COLUMNS, SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

CODES = [
    ("type", "PRIJEM", "In", "CREDIT"),
    ("type", "VYDAJ", "Out", "DEBIT"),
    ("type", "VYBER", "Teller's \\ payout", "DEBIT"),
    ("type", "STORNO", "Reversal", "CREDIT"),
    ("type", "MEMO", "Note", None),
    ("operation", "VKLAD", "Cash in", None),
    ("operation", "VYBER", "Cash out", None),
    ("operation", "VYBER KARTOU", "Card", None),
    ("operation", "PREVOD NA UCET", 'Transfer, "outgoing"', None),
    ("operation", "N/A", " None ", None),
    ("k_symbol", "SIPO", "Bills", None),
    ("k_symbol", "UVER", "Instalment", None),
    ("k_symbol", "N/A", "None", None),
    ("frequency", "POPLATEK MESICNE", "Monthly", None),
    ("frequency", "POPLATEK TYDNE", "Weekly", None),
    ("frequency", "POPLATEK PO OBRATU", "After Transaction", None),
    ("frequency", "POPLATEK ROCNE", "Yearly", None),
]

FEED_START = datetime(1998, 10, 1, tzinfo=UTC)

_MALFORMED_VALUES = [
    None,
    None,
    "",
    " ",
    "?",
    "12.0",
    "1,5",
    "12d",
    "\x0112",
    "１２",
    "9" * 25,
    "930230",
]
_EDGE_CASE_STRINGS = [
    'a;"b"\\',
    "two\nlines",
    "cr\r\nlf\r",
    "\tSIPO",
    "sipo",
    "ž\U0001f3e6" * 700,
    "A-B",
]


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except for ``code_lookup``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [field.replace("`", "").split() for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = tables.get(name, CODES if name == "code_lookup" else [])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_district_row(district_id, **overrides) -> tuple:
    """Build a valid raw district row, with optional column overrides."""
    values = [
        district_id,
        "Name",
        "Region",
        1000,
        1,
        2,
        3,
        4,
        5,
        50.5,
        9000,
        1.5,
        2.5,
        100,
        10,
        20,
    ]
    return _make_raw_row(RAW_COLUMNS["district"], values, overrides)


def make_account_row(account_id, **overrides) -> tuple:
    """Build a valid raw account row, with optional column overrides."""
    return _make_raw_row(
        RAW_COLUMNS["account"], [account_id, 1, "POPLATEK MESICNE", 930101], overrides
    )


def make_trans_row(trans_id, **overrides) -> tuple:
    """Build a valid raw transaction row, with optional column overrides."""
    values = [trans_id, 1, 950115, "PRIJEM", "VKLAD", 100, 100, None, None, None]
    return _make_raw_row(RAW_COLUMNS["trans"], values, overrides)


def make_feed_message(feed_id: int, offset_hours: float, row: tuple) -> tuple:
    """Wrap a raw row in a feed message sent ``offset_hours`` after ``FEED_START``."""
    return (feed_id, FEED_START + timedelta(hours=offset_hours), *row)


def make_clean_bank() -> dict[str, list[tuple]]:
    """Build a dataset that passes all quality gates and whose balances reconcile."""
    return {
        "raw_district": [make_district_row(1), make_district_row(69, a12="?", a15="?")],
        "raw_account": [
            make_account_row(1),
            make_account_row(2, district_id=69, frequency=" POPLATEK TYDNE"),
        ],
        "raw_trans": [
            make_trans_row(1, date=930101),
            make_trans_row(
                2, type="VYDAJ", operation="VYBER", amount="30.50", balance="69.50"
            ),
            make_trans_row(
                3,
                account_id="002",
                date=981231,
                amount=7,
                balance=7,
                bank="AB",
                account="12.0",
            ),
        ],
        "raw_order": [("1", "1", "AB", "12", "5", " ")],
    }


def make_dirty_bank(seed: int) -> dict[str, list[tuple]]:
    """Generate a small dataset with many ties, duplicates, gaps and malformed values."""
    rng = random.Random(seed)
    choice = rng.choice
    account_ids = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, -3, 2**63 - 1]

    def corrupt_row(row: tuple, probability: float = 0.025) -> tuple:
        def corrupt_value(value):
            if rng.random() < probability:
                return choice(_MALFORMED_VALUES)
            if value is None or rng.random() > 0.08:
                return value
            return choice(
                [" {} ", "0{}", "\t{}"] if value[0].isdigit() else [" {} "]
            ).format(value)

        return tuple(
            corrupt_value(None if value is None else str(value)) for value in row
        )

    def add_duplicates(rows: list[tuple], count: int) -> list[tuple]:
        duplicates = rng.choices(rows, k=count)
        key_conflicts = [(choice(rows)[0], *choice(rows)[1:]) for _ in range(count)]
        return rows + duplicates + key_conflicts + [(None,) * len(rows[0])] * 2

    def generate_date() -> str:
        if rng.random() < 0.1:
            return choice(["921231", "930101", "960229", "981231", "990101", "000101"])
        month_start = date(
            choice([1994, 1997, 1997, 1998, 1998, 1998]), rng.randint(1, 12), 1
        )
        return (month_start + timedelta(choice([-1, 0, 0, 4, 5, 6]))).strftime("%y%m%d")

    def generate_account(account_id) -> tuple:
        frequency = choice(
            [code for code_type, code, *_ in CODES if code_type == "frequency"][:3] * 4
            + ["X"]
        )
        return corrupt_row(
            (
                account_id,
                choice([1, 1, 2, 3, 4, 5, 69, 404]),
                frequency,
                generate_date(),
            )
        )

    def generate_trans(trans_id) -> tuple:
        rare_types = ["STORNO", "MEMO", "vydaj", None]
        trans_type, operation, *details = choice(
            [
                ("PRIJEM", "VKLAD", None, None, "0"),
                ("PRIJEM", None, "UROK", None, None),
                (
                    "PRIJEM",
                    "PREVOD Z UCTU",
                    " ",
                    choice(["AB", "ab", "A/1"]),
                    rng.randint(1, 900),
                ),
                (
                    "VYDAJ",
                    "PREVOD NA UCET",
                    "UVER",
                    "AB",
                    choice(["12", "12.0", "1.2E+1", "11.5"]),
                ),
                (
                    "VYDAJ",
                    "PREVOD NA UCET",
                    choice(["SIPO", "POJISTNE", None]),
                    "CD",
                    choice([9, 10]),
                ),
                (
                    "VYDAJ",
                    "VYBER",
                    choice(["SANKC. UROK", "SLUZBY", *_EDGE_CASE_STRINGS]),
                    None,
                    None,
                ),
                (
                    choice(["VYDAJ", "VYBER"]),
                    choice(["VYBER", "VYBER KARTOU"]),
                    None,
                    None,
                    None,
                ),
                ("VYBER", "VYBER", " ", "EF", "1e30"),
                (
                    choice(rare_types),
                    choice(["A", "A-B"]),
                    choice(["B-C", "C"]),
                    None,
                    5,
                ),
            ]
        )
        amount = choice(
            [100, 100, 100, 101, 98, "99.995", "1e2", 0, -100, 40000, 39999.99, 50000]
        )
        balance = choice([-200, -100, -0.01, 0, 100, 200, 300, 9999999999.99])
        return corrupt_row(
            (
                trans_id,
                choice(account_ids),
                generate_date(),
                trans_type,
                operation,
                amount,
                balance,
                *details,
            )
        )

    def generate_district(district_id: int) -> tuple:
        region = choice(["N", "S", None])
        population = choice([0, 800, 4000])
        return corrupt_row(
            make_district_row(
                district_id,
                a3=region,
                a4=population,
                a11=8000 + district_id**2,
                a16=district_id,
            )
        )

    def generate_client() -> tuple:
        return choice([706213, 705229, 725229, 701301, 5101, 1005101, 640229]), choice(
            [1, 9]
        )

    def generate_disposition() -> tuple:
        return (
            rng.randint(1, 30),
            rng.randint(1, 20),
            choice(["OWNER", "owner", "DISPONENT"]),
        )

    def generate_card() -> tuple:
        return rng.randint(1, 33), choice(["youth", "Premium", " "]), generate_date()

    def generate_loan() -> tuple:
        duration_months = [0, 1, 12, 2**31 - 1]
        return (
            choice(account_ids),
            generate_date(),
            1200,
            choice(duration_months),
            choice([100, 101]),
            choice("AABCCCDx"),
        )

    def generate_order() -> tuple:
        payer_id = choice(account_ids)
        return (
            payer_id,
            choice(["AB", "CD"]),
            choice(["12.0", 9]),
            choice([100, 98]),
            choice(_EDGE_CASE_STRINGS),
        )

    def generate_feed(rows: list[tuple], hour_offsets: range) -> list[tuple]:
        return [
            make_feed_message(feed_id, choice(hour_offsets), row)
            for feed_id, row in enumerate(rows, 1)
        ]

    def generate_rows(count: int, row_factory) -> list[tuple]:
        return add_duplicates(
            [corrupt_row((row_id, *row_factory())) for row_id in range(1, count + 1)], 2
        )

    transactions = add_duplicates(
        [generate_trans(trans_id) for trans_id in range(1, 900)], 25
    )
    transactions += [make_trans_row(901, account_id=2, date=980301)] * 60 + [
        make_trans_row(902, account_id=77)
    ]
    districts = [generate_district(district_id) for district_id in range(1, 7)]
    feed_rows = [
        *rng.choices(transactions, k=150),
        *(generate_trans(rng.randint(850, 950)) for _ in range(300)),
    ]
    return {
        "raw_trans": transactions,
        "raw_district": add_duplicates(
            [*districts, make_district_row(69, a12="?"), make_district_row(7, a15="?")],
            1,
        ),
        "raw_account": add_duplicates(
            [generate_account(n) for n in (*account_ids[3:], 10, 11)], 1
        ),
        "raw_client": generate_rows(25, generate_client),
        "raw_disp": generate_rows(30, generate_disposition),
        "raw_card": generate_rows(25, generate_card),
        "raw_loan": generate_rows(40, generate_loan),
        "raw_order": generate_rows(25, generate_order),
        "trans_feed": generate_feed(add_duplicates(feed_rows, 40), range(0, 2400, 12)),
        "account_feed": generate_feed(
            [generate_account(choice([*account_ids, 77, 78])) for _ in range(70)],
            range(-9600, 1200, 180),
        ),
        "trans_file_line": _make_dirty_file_lines(rng),
    }


def _make_dirty_file_lines(rng: random.Random) -> list[tuple]:
    fields = ["1", "1", "x y", "", '""', " ", '"a;b"', '"say ""hi"""']
    fields += ["back\\", '"\\"', '""""', "?"]
    lines = []
    for file_id in range(1, 13):
        header = rng.sample(RAW_COLUMNS["trans"], k=10)
        invalid_names = {2: header[0].upper(), 3: header[1], 4: f"{header[0]};extra"}
        header[0] = invalid_names.get(file_id, f'"{header[0]}"')
        if file_id != 5:
            lines.append((file_id, 1, ";".join(header)))
        for line_no in range(2, {1: 120, 6: 2}.get(file_id, 8)):
            num_fields = rng.choice([10] * 12 + [0, 9, 11])
            values = rng.choices(
                fields * 8 + ['a"b', '"open', ' "late"', '"early" '], k=num_fields
            )
            lines.append((file_id, line_no, ";".join(values)))
    return lines


def _make_raw_row(
    columns: Sequence[str], values: Sequence, overrides: Mapping
) -> tuple:
    row = dict(zip(columns, values, strict=True)) | dict(overrides)
    return tuple(None if row[name] is None else str(row[name]) for name in columns)
