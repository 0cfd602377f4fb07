"""Verify that extra input columns do not affect results, regardless of name or type."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, junk, generate_prose
from tillhouse.llm.chat_layouts import with_canonical_turns
from tillhouse.llm.chat_template import with_formatted_chat
from tillhouse.llm.language import fit_language_profiles, with_language
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_network import fit_quality_network, with_quality_score
from tillhouse.llm.quality_rules import judge_documents
from tillhouse.llm.queries import build_corpus_mixture
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.top_k import top_inner_products
from tillhouse.llm.url_lists import with_blocklist_status
from tillhouse.runtime import create_small_dataframe

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, quality int,"
    " url string, fetched_at date, embedding array<bigint>, record string"
)
INTERNAL_COLUMN_NAMES = """
    row id key size count group hash line position words draw label quota weight copy copies visit
    pattern slot first vector number paths Through _key _KEY_ _lost _lines _source _quota _range
    _value _salt _visit _language _fingerprint _layout _flat _rendered
""".split()
SPECIAL_CHAR_COLUMN_NAMES = ["row.id", "two words", "back`tick"]


def judge_urls(rows):
    schema = "list_name string, pattern string, action string, listed_on date"
    entry = "spam", "1.example", "block", date(2020, 1, 1)
    return with_blocklist_status(
        rows, create_small_dataframe(rows.sparkSession, [entry], schema)
    )


COLUMN_PRESERVING_OPERATORS = {
    "url_lists": judge_urls,
    "language": lambda rows: with_language(rows, fit_language_profiles(rows)),
    "line_dedup": drop_common_lines,
    "quality_network": lambda df: with_quality_score(
        df, fit_quality_network(df, df, steps=2)
    ),
    "simhash": drop_near_duplicates,
    "mixing": lambda rows: build_corpus_mixture(rows).apply(rows),
    "chat": lambda rows: with_formatted_chat(with_canonical_turns(rows)),
}
COLUMN_IGNORING_OPERATORS = {
    "packing": pack_documents,
    "quality_rules": judge_documents,
    "top_k": lambda rows: top_inner_products(rows, rows, 2, id_col="doc_id"),
}
OPERATORS = COLUMN_PRESERVING_OPERATORS | COLUMN_IGNORING_OPERATORS


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(frame, name):
    texts = [
        *EDGE_CASE_TEXTS,
        junk(0, 60),
        *(f"{generate_prose(n, 60)}\n{generate_prose(99, 12)}" for n in range(6)),
    ]
    # The URLs and chat record are synthetic test data.
    chat = '{"prompt": "Hi", "completion": "Hello"}'
    rows = [
        (
            n or None,
            text,
            "aa",
            [None, "web"][n % 2],
            n % 2,
            f"{n}.example",
            None,
            [n, 1],
            chat,
        )
        for n, text in enumerate(texts)
    ]
    base_df = frame(rows + rows[-2:] * 9, SCHEMA)
    extra_cols = INTERNAL_COLUMN_NAMES + SPECIAL_CHAR_COLUMN_NAMES
    value = F.create_map(F.lit("k"), F.lit(7))
    wide_df = base_df.select("*", *(value.alias(column) for column in extra_cols))

    expected = [row.asDict() for row in OPERATORS[name](base_df).collect()]
    actual = [row.asDict() for row in OPERATORS[name](wide_df).collect()]
    if name in COLUMN_PRESERVING_OPERATORS:
        assert all(
            row.pop(column) == {"k": 7} for row in actual for column in extra_cols
        )
    assert expected and sorted(actual, key=repr) == sorted(expected, key=repr)
