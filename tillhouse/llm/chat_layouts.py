"""Normalize chat records with different layouts into canonical turns by schema fingerprinting.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. A corpus
has far fewer fingerprints than records, so each is matched once to a declarative ``Layout``, and
the layouts are compiled into column expressions that yield an array of (role, text).

A single traversal extracts both a record's paths and their text values. Spark's JSON parser is not
used, because one very long string or number anywhere in a record makes it reject the whole record.
"""

import json
from collections.abc import Container, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import apply_elementwise, unique_column_name, encode_utf8
from tillhouse.runtime import materialize

_ARRAY_WILDCARD = "[]"
_FLATTENED_SCHEMA = "paths array<string>, texts map<string, array<string>>"


class SingleTurnSpec(NamedTuple):
    """Maps one field to a turn, adding the non-empty ``appended`` fields as paragraphs."""

    role: str
    path: str
    appended: tuple[str, ...] = ()
    is_optional: bool = False

    @property
    def paths(self) -> list[str]:
        """The field paths that this spec reads."""
        return [self.path, *self.appended]

    @property
    def required(self) -> list[str]:
        """The field paths that a record must have."""
        return [] if self.is_optional else [self.path]

    def turns(self, texts: Column) -> Column:
        """Return a single-turn array, or an empty array if the turn is optional and empty."""
        paragraphs = (
            F.nullif(F.array_join(texts[path], ""), F.lit("")) for path in self.paths
        )
        turns = F.array(_build_turn(F.lit(self.role), F.concat_ws("\n\n", *paragraphs)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.is_optional
            else turns
        )


class TurnListSpec(NamedTuple):
    """Maps each array element to a turn. Roles not listed in ``renamed`` are left unchanged."""

    array: str
    role: str
    text: str
    renamed: Mapping[str, str] = {}

    @property
    def paths(self) -> list[str]:
        """The field paths that this spec reads."""
        return [
            f"{self.array}{_ARRAY_WILDCARD}.{field}" for field in (self.role, self.text)
        ]

    @property
    def required(self) -> list[str]:
        """The field paths that a record must have."""
        return self.paths

    def turns(self, texts: Column) -> Column:
        """Return the turns in array order."""

        def normalize_turn(role: Column, text: Column) -> Column:
            role_cases = (F.when(role == old, new) for old, new in self.renamed.items())
            return _build_turn(F.coalesce(*role_cases, role), text)

        return F.zip_with(*(texts[path] for path in self.paths), normalize_turn)


Layout = Sequence[SingleTurnSpec | TurnListSpec]

_SYSTEM_TURN = SingleTurnSpec("system", "system", is_optional=True)

# Common layouts in priority order. The first one that matches a fingerprint is used.
LAYOUTS: Mapping[str, Layout] = {
    "messages": (_SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
    "message_parts": (_SYSTEM_TURN, TurnListSpec("messages", "role", "content[].text")),
    "speakers": (
        _SYSTEM_TURN,
        TurnListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "contents": (
        SingleTurnSpec("system", "system_instruction.parts[].text", is_optional=True),
        TurnListSpec("contents", "role", "parts[].text", {"model": "assistant"}),
    ),
    "instruction": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "instruction", appended=("input",)),
        SingleTurnSpec("assistant", "output"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "prompt"),
        SingleTurnSpec("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "prompt"),
        SingleTurnSpec("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "question"),
        SingleTurnSpec("assistant", "answer"),
    ),
}


def with_canonical_turns(
    records: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to rows that contain one JSON record each.

    All rows are returned, including duplicates. A record that is null, is not a JSON object or
    matches no layout gets a null layout and null turns; use ``build_schema_catalogue`` to inspect
    such records. Null fields are treated as missing, fields that no layout reads are ignored, and a
    message's missing role or text becomes an empty string. Numbers keep their original formatting,
    and unpaired surrogates become question marks. If several layouts match, the first is used.
    Records are never truncated, existing output columns are overwritten, and empty input produces
    empty output.

    Records are not shuffled as long as the fingerprint lookup table is small enough to broadcast.
    """
    flat_col, fingerprint_col, layout_col = (
        unique_column_name(records, prefix)
        for prefix in ("flat", "fingerprint", "layout")
    )
    # Materialize, or Spark would push a layout filter down to the records and parse them again.
    catalogue = build_schema_catalogue(records, record_col, layouts)
    layout_lookup = materialize(
        catalogue.select("fingerprint", "layout").toDF(fingerprint_col, layout_col)
    )
    layout_paths = {
        path for layout in layouts.values() for spec in layout for path in spec.paths
    }
    paths = F.col(flat_col)["paths"]
    texts = F.col(flat_col)["texts"]
    flattened = records.withColumn(flat_col, _flatten_column(record_col, layout_paths))
    joined = flattened.withColumn(fingerprint_col, F.xxhash64(paths)).join(
        layout_lookup, fingerprint_col, "left"
    )
    turn_cases = (
        F.when(
            F.col(layout_col) == layout_name,
            F.concat(*(spec.turns(texts) for spec in layout)),
        )
        for layout_name, layout in layouts.items()
    )
    output_columns = {
        "fingerprint": F.col(fingerprint_col),
        "layout": F.col(layout_col),
        "turns": F.coalesce(*turn_cases),
    }
    return joined.withColumns(output_columns).drop(
        flat_col, fingerprint_col, layout_col
    )


def build_schema_catalogue(
    records: DataFrame,
    record_col: str = "record",
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``records`` count and nullable ``layout``."""
    schemas = (
        records.select(extract_field_paths(record_col).alias("paths"))
        .groupBy("paths")
        .count()
    )
    layout_cases = (
        F.when(_matches_layout(F.col("paths"), layout), name)
        for name, layout in layouts.items()
    )
    return schemas.select(
        F.xxhash64("paths").alias("fingerprint"),
        "paths",
        F.col("count").alias("records"),
        F.coalesce(*layout_cases).alias("layout"),
    )


def extract_field_paths(record: Column | str) -> Column:
    """Return the sorted, distinct paths of a JSON object's non-null values; empty for non-objects."""
    return _flatten_column(record, wanted=())["paths"]


def _flatten_column(record: Column | str, wanted: Container[str]) -> Column:
    """Flatten a record into its ``paths`` and the ``texts`` at the ``wanted`` paths.

    A path has one text per element of its outermost array, or a single text if it has no array.
    Texts in nested arrays are concatenated.
    """
    return apply_elementwise(
        lambda value: _flatten_record(value, wanted),
        _FLATTENED_SCHEMA,
        encode_utf8(record),
    )


def _flatten_record(
    record: bytes, wanted: Container[str]
) -> tuple[list[str], dict[str, list[bytearray]]]:
    try:
        parsed = json.loads(record, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        parsed = None
    paths, texts = set(), {}
    for path, (index, n_elements), value in _iter_leaves(
        parsed if isinstance(parsed, dict) else {}
    ):
        paths.add(path)
        if path in wanted:
            if path not in texts:
                texts[path] = [bytearray() for _ in range(n_elements)]
            text = value if isinstance(value, str) else json.dumps(value)
            texts[path][index] += text.encode(errors="replace")
    return sorted(paths), texts


def _iter_leaves(record: dict) -> Iterator[tuple[str, tuple[int, int], object]]:
    """Yield each non-null leaf's path, outermost array (index, length) and value, in order."""
    stack = [("", None, record)]
    while stack:
        path, array_pos, value = stack.pop()
        if isinstance(value, dict):
            for name, child in reversed(value.items()):
                segment = name if name.isidentifier() else json.dumps(name)
                stack.append(
                    (f"{path}.{segment}" if path else segment, array_pos, child)
                )
        elif isinstance(value, list):
            for index in reversed(range(len(value))):
                stack.append(
                    (
                        path + _ARRAY_WILDCARD,
                        array_pos or (index, len(value)),
                        value[index],
                    )
                )
        elif value is not None:
            yield path, array_pos or (0, 1), value


def _matches_layout(paths: Column, layout: Layout) -> Column:
    """Check that all required paths exist and no field the layout reads is nested differently."""
    required_paths = F.lit([path for spec in layout for path in spec.required])
    layout_paths = F.lit([path for spec in layout for path in spec.paths])

    def is_descendant(path: Column, ancestor: Column) -> Column:
        next_char = F.substr(path, F.length(ancestor) + 1, F.lit(1))
        return path.startswith(ancestor) & next_char.isin(".", "[")

    def has_nesting_conflict(path: Column) -> Column:
        return F.exists(
            layout_paths,
            lambda expected: is_descendant(path, expected)
            | is_descendant(expected, path),
        )

    return (F.size(F.array_except(required_paths, paths)) == 0) & ~F.exists(
        paths, has_nesting_conflict
    )


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
