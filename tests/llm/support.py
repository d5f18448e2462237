"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from footcast.llm.corpus import SCHEMAS
from footcast.llm.tokenizer import DEFAULT_FILE
from tests.support import make_arrow_table, make_dataframe

# Syllables for three synthetic languages.
SYLLABLES = {
    "xa": "ka ti mo ru sen pa lo ni".split(),
    "xb": "sch ung ber ei pf ö zu keit".split(),
    "xc": "да не ко ми ло ст ру я".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "123 456 !!! ...",
    "no break em　wide\u0085next   x\x1cy\x00z",
    "é ́ İstanbul ΟΔΟΣ ǅ 日本語のテキスト 🙂🙂 ß",
    "it's <|endoftext|> done.<|startoftext|>We'll see, <|ENDOFTEXT|>",
    "x" * 5000,
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = """
    text_hash words place part hash fingerprint score tokens at row label draw result document a.b
""".split()


def generate_text(seed: int, n_words: int, lang: str = "xa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def with_edge_case_rows(rows: list[tuple]) -> list[tuple]:
    """Return the (id, text) rows plus ``EDGE_CASE_TEXTS``, a duplicate, a very long text, and extreme and null ids."""
    edge_case_rows = [
        (1000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        (2**62, generate_text(-1, 30_000)),
        (-(2**62), generate_text(-2, 30)),
        (None, generate_text(-3, 30)),
    ]


def documents(
    spark, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return (
        make_dataframe(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_same_rows(result: DataFrame, expected: list[tuple]) -> None:
    actual = [tuple(row.values()) for row in result.toArrow().to_pylist()]
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(
    texts: list[str | None], path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path or tokenizer_path())
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
