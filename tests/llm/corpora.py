"""Small test corpora. All texts and URLs, including malformed ones, are synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.sources.tables import create_small_table

Document = tuple[int | None, str | None]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ble chi de é fa gor hu in jo ka lich mé nu ö pa que ri ß tion ul ve wa zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "  two   Words\n",
    "no\u00a0break and\u2003em space\u0085next\x1cseparator \u3000 \u00a0 end",
    "İstanbul ÀÉÎ Straße ǅ K",
    "nul\x00inside \x00 and \ufffd replaced",
    "😀 𝒜 日本語のテキスト、空白なし。 e\u0301 ▁marker▁",
    "it's  they'll 'd <|endoftext|> <s> </s> 1234567 #*$%&|<>\r\n\r\n\t tail \n",
    "w" * 5000,
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "key row lane lanes copy serial node size digest spans cut id value block x0".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words with a compression ratio similar to natural language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new, distinct words."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Build edge cases: unusual and long texts, duplicate texts and rows, and null, duplicate and extreme IDs."""
    duplicate_text = generate_text(1, 90)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(2, 200_000)),
        (21, duplicate_text),
        (21, duplicate_text),
        (22, duplicate_text.translate(str.maketrans("abc", "ABC"))),
        (23, duplicate_text.replace(" ", "\n  ")),
        (None, duplicate_text),
        (None, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, None),
        (24, generate_text(5, 70)),
        (24, generate_text(6, 70)),
        (-(2**63), generate_text(7, 55)),
        (2**63 - 1, generate_text(7, 55)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return create_small_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a dotted one, each set to its own name."""
    return df.select(
        "*", *[F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, "a.b")]
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    names = [*INTERNAL_COLUMN_NAMES, "a.b"]
    assert set(df.select(*[f"`{name}`" for name in names]).collect()) == {tuple(names)}


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
