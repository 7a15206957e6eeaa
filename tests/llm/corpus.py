"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "It's  we'LL \n\n Done.\r\nNext\tline \u00a0x\u2003 y \u3000z\x1c\x85 end ",
    "żółć 数据 ñandú 🙂🙂 ½ ٣ e\u0301 \x00 <|endoftext|> a1b2 ''s",
    "a" * 3000,
    " " * 700 + "!?" * 400,
]

_SYLLABLES = [
    "ta",
    "ro",
    "mi",
    "ken",
    "su",
    "lo",
    "é",
    "ba",
    "dur",
    "ni",
    "ße",
    "po",
    "va",
    "chi",
    "on",
    "el",
]


def generate_text(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [""] * 8 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def create_df(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = DOCUMENTS_SCHEMA,
    clashing: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, adding a constant string column for each name in ``clashing``."""
    return (
        create_small_dataframe(spark, rows, schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(clashing, lit("mine")))
    )


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
