"""Small corpora and helpers for the text operator tests. All texts are synthetic."""

import io
import random
import re
import string
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO",
    "  leading and trailing  ",
    "no break em space unit\x1fseparator next\x85line nul\x00inside",
    "ÉCOLE école İstanbul ẞ 𝔘𝔫𝔦 🙂🙂 漢字",
    "line\r\nline\r\nline\n\n \n \nline",
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row of host path rule verdict token shard anchor text_sha256 keep_id group_size place kept "
    "lot bucket rank block slot position selected member copy fingerprint score held_out size "
    "record_hash ids count a.b"
).split() + ["with space"]


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(TO_LOWER))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with ``num_partitions`` partitions."""
    return make_df(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def has_python_operator(plan: str) -> bool:
    return bool(re.search("Python|Pandas|MapInArrow|InArrow", plan))


def count_text_shuffles(df: DataFrame) -> int:
    """Execute ``df`` and count the hash-partitioned shuffles that include full rows or text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    final_plan, node_details = stdout.getvalue().split("Initial Plan", 1)
    exchange_pattern = (
        r"(\(\d+\)) Exchange\nInput .*\b(?:row|text|buf)#.*\nArguments: hash"
    )
    return sum(
        f"- Exchange {node_id}" in final_plan
        for node_id in re.findall(exchange_pattern, node_details)
    )
