"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import apply_elementwise, unique_column_name

_RENDERED_SCHEMA = (
    "formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_PARSED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


class ChatTemplate:
    """Defines turn markers, with reversible escaping so that text is never parsed as a marker.

    ``markers`` maps each role to its opening and closing strings. For any other role, the role name
    is written between the first two strings of ``other``, and the third closes the turn. The loss
    mask selects the text of the ``trained`` roles.

    Text is escaped by inserting a backslash after each backslash and after the first character of
    each control string, so ``</s>`` is written ``<\\/s>``.
    """

    def __init__(
        self,
        begin: str,
        markers: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        trained: Sequence[str] = ("assistant",),
    ):
        self.begin = begin
        self.markers = dict(markers)
        self.other = other
        self.trained = trained
        self.controls = sorted(
            {begin, *other, *(marker for pair in markers.values() for marker in pair)}
        )
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        if len({begin, other[0], *self._roles}) < len(markers) + 2:
            raise ValueError("every kind of turn needs an opening marker of its own")
        _validate_control_strings(self.controls)
        control_pattern = "|".join(map(re.escape, self.controls))
        self._to_escape = re.compile(rf"(?=\\|{control_pattern}).", re.DOTALL)
        self._control = re.compile(f"({control_pattern})")

    def render(self, turns: list[dict | None] | None) -> tuple | None:
        """Return the formatted text and the code point spans of the text to train on."""
        if turns is None:
            return None
        parts = [self.begin]
        spans = []
        offset = len(self.begin)
        for turn in filter(None, turns):
            role = turn["role"] or ""
            text = self._escape(turn["text"] or "")
            fallback_markers = (
                self.other[0] + self._escape(role) + self.other[1],
                self.other[2],
            )
            opening, closing = self.markers.get(role, fallback_markers)
            start = offset + len(opening)
            if role in self.trained:
                spans.append((start, start + len(text)))
            parts += opening, text, closing
            offset = start + len(text) + len(closing)
        return "".join(parts), spans

    def read(self, rendered: dict) -> tuple | None:
        """Parse formatted text into its turns and the text in its loss spans, both unescaped."""
        formatted = rendered["formatted"]
        spans = rendered["loss_spans"] or []
        if formatted is None:
            return None
        parts, turns = self._control.split(formatted), []
        for i in range(1, len(parts), 2):
            if parts[i] in self._roles:
                turns.append((self._roles[parts[i]], _unescape(parts[i + 1])))
            elif parts[i] == self.other[1]:
                turns.append((_unescape(parts[i - 1]), _unescape(parts[i + 1])))
        return turns, "".join(
            _unescape(formatted[span["start"] : span["end"]]) for span in spans
        )

    def _escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _validate_control_strings(controls: list[str]) -> None:
    """Reject control strings that cannot be escaped or that adjacent text could make ambiguous."""
    for control in controls:
        suffixes = tuple(control[start:] for start in range(1, len(control)))
        overlaps = any(other.startswith(suffixes) for other in controls)
        is_substring = sum(control in other for other in controls) > 1
        if not suffixes or "\\" in control or overlaps or is_substring:
            raise ValueError(
                f"{control!r} cannot be told apart from text or from another marker"
            )


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    markers={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def with_formatted_chat(
    chats: DataFrame,
    turns_col: str = "turns",
    template: ChatTemplate = INSTRUCT_TEMPLATE,
) -> DataFrame:
    """Add ``formatted`` text and ``loss_spans``, the (start, end) code point ranges to train on.

    All rows are returned, including duplicates, without a shuffle; empty input produces empty
    output. A null turns array produces nulls, and an empty one produces only the begin marker. Null
    turns are skipped, a null role or text is treated as empty, and nothing is truncated. Existing
    output columns are overwritten.
    """
    rendered_col = unique_column_name(chats, "rendered")
    rendered = chats.withColumn(
        rendered_col,
        apply_elementwise(template.render, _RENDERED_SCHEMA, F.col(turns_col)),
    )
    output_columns = {
        field: F.col(rendered_col)[field] for field in ("formatted", "loss_spans")
    }
    return rendered.withColumns(output_columns).drop(rendered_col)


def parse_formatted_chat(template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Parse ``formatted`` and ``loss_spans`` into a struct of ``turns`` and ``loss_text``."""
    return apply_elementwise(
        template.read, _PARSED_SCHEMA, F.struct("formatted", "loss_spans")
    )


def compute_chat_digests(
    formatted: DataFrame,
    id_col: str = "conv_id",
    template: ChatTemplate = INSTRUCT_TEMPLATE,
) -> DataFrame:
    """Parse each formatted conversation and compute counts and SHA-256 digests of its content.

    Compare these with digests of the source to verify that formatting lost and leaked nothing.
    """
    parsed = formatted.select(
        id_col,
        F.length("formatted").alias("length"),
        parse_formatted_chat(template).alias("read"),
    )
    serialized_turns = F.transform(
        "read.turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        id_col,
        F.array_size("read.turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("read.loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("read.loss_text", 256).alias("loss_sha256"),
        F.col("length").cast("bigint").alias("formatted_chars"),
    )
