"""Helpers for building small test corpora. All text, including junk text, is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One two",
    "\x0b\x0cA\u00a0É\x1c b",
    "🎁 " * 9,
    "a\0b\n\n",
]
SYLLABLES = {
    "aa": "ka lo mi ne su ta vi ro da pe".split(),
    "bb": "sch ung ei tz ach ver ö ß heit ge".split(),
    "cc": "жи ло да пре ны ко ст ва ми ру".split(),
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}


def generate_prose(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate sentences of random words, twelve words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + 12]) for i in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: all-caps, symbol-heavy or repetitive, depending on the seed."""
    words = generate_prose(seed, n_words).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}#$%" for word in words],
        [words[i // 40] for i in range(n_words)],
    ]
    return " ".join(variants[seed % len(variants)])


def write_table(corpus_dir: Path, name: str, schema: str, rows: list[tuple]) -> str:
    """Write rows as a Parquet table in ``corpus_dir`` and return the directory path."""
    fields = [definition.split() for definition in schema.split(",")]
    arrow_schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), corpus_dir / f"{name}.parquet"
    )
    return str(corpus_dir)


def fetch_sql_rows(corpus_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``corpus_dir`` and return its rows."""
    connection = duckdb.connect()
    for path in Path(corpus_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection.sql(sql).fetchall()
