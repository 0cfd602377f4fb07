"""Extract records from a DataFrame of HTML pages.

Spark has no HTML functions and its XML functions reject typical web pages, so this step runs in
Python on Arrow batches. It returns only the raw text of each field; casting is left to Spark.
Pages are tokenized with a single regular expression, which is four times as fast as ``html.parser``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime import limit_arrow_batches

# HTML void elements, which have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Markup is a comment, a whole script or style element, a tag (group 2) or a declaration. Each may
# run to the end of the page, and possessive quantifiers prevent catastrophic backtracking, so
# malformed HTML cannot stall a task.
_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style)(?=[\s/>]){_TAG_BODY}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?[a-z][^\s/>]*+{_TAG_BODY})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_DIGIT = re.compile("[0-9]")
# Captures the first eight significant digits of a long numeric entity, which is already enough to
# exceed the Unicode range.
_LONG_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHARACTERS_PER_BATCH = 500_000
_PAGE_BYTES_PER_BATCH = 2**22
# Product-specific tags rarely repeat, and each cache entry uses far more memory than its text.
_MAX_CACHED_TAGS = 2_000


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its selector tokens (``td``, ``#id``, ``.class``) and span in the page."""

    tag: str
    markers: frozenset[str]
    attributes: dict[str, str]
    parent: "Element | None"
    first: int
    text_from: int
    end: int = 0
    text_to: int = 0


class ParsedPage:
    """A page's elements and non-blank text nodes, each in document order.

    An end tag closes the nearest open element with that name and any elements still open inside
    it. Unmatched end tags are ignored. ``tag_cache`` is a bounded cache shared between pages.
    """

    def __init__(self, html: str, tag_cache: dict):
        self.elements, self.texts, self.owners = elements, texts, owners = [], [], []
        self.document = current = Element("", frozenset(), {}, None, 0, 0)
        open_tag_counts = defaultdict(int)
        tokens = _MARKUP.split(html) + [None, None]
        for text, raw_tag in zip(tokens[::3], tokens[2::3]):
            if text and (text := _decode_entities(text).strip()):
                texts.append(text)
                owners.append(current)
            if raw_tag is None:
                continue
            if raw_tag not in tag_cache:
                if len(tag_cache) >= _MAX_CACHED_TAGS:
                    tag_cache.clear()
                tag_cache[raw_tag] = _parse_tag(raw_tag)
            tag, markers, attributes, should_close = tag_cache[raw_tag]
            if raw_tag[0] != "/":
                current = Element(
                    tag, markers, attributes, current, len(elements) + 1, len(texts)
                )
                elements.append(current)
                open_tag_counts[tag] += 1
            while should_close and open_tag_counts[tag]:
                current.end, current.text_to = len(elements), len(texts)
                open_tag_counts[current.tag] -= 1
                should_close = current.tag != tag
                current = current.parent
        while current:
            current.end, current.text_to = len(elements), len(texts)
            current = current.parent

    def find(self, root: Element, selector: str) -> Iterator[Element]:
        """Find descendants that match a simple selector such as ``tr.row``, ``#grid`` or ``td``."""
        required = frozenset(selector.replace(".", " .").replace("#", " #").split())
        return (
            element for element in self.descendants(root) if required <= element.markers
        )

    def descendants(self, element: Element) -> Iterator[Element]:
        """Iterate over all descendants of an element."""
        return map(self.elements.__getitem__, range(element.first, element.end))

    def text(self, element: Element) -> str:
        """Concatenate an element's stripped text nodes without a separator."""
        return "".join(self.texts[element.text_from : element.text_to])


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating long numeric ones that Python refuses to convert."""
    return unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


def _parse_tag(raw_tag: str) -> tuple[str, frozenset, dict, bool]:
    """Return a tag's name, selector tokens and attributes, and whether it closes an element."""
    (tag, _), *attribute_pairs = [
        (name.lower(), _decode_entities("".join(values)))
        for name, *values in _ATTRIBUTE.findall(raw_tag)
    ]
    attributes = dict(attribute_pairs)
    classes = [f".{name}" for name in attributes.get("class", "").split()]
    markers = frozenset([tag, f"#{attributes.get('id', '')}", *classes])
    is_self_closing = tag in VOID_TAGS or _ATTRIBUTE.sub("_", raw_tag).endswith("/")
    return tag, markers, attributes, is_self_closing or raw_tag[0] == "/"


@dataclass(frozen=True)
class Layout:
    """Selectors for extracting records from a known page layout.

    ``rows`` is a selector path below ``container``. ``cells`` maps each field to a selector within
    the row, and ``attributes`` maps each field to an attribute of the row element.
    """

    name: str
    container: str
    rows: tuple[str, ...]
    cells: Mapping[str, str]
    attributes: Mapping[str, str] = field(default_factory=dict)
    every_container: bool = False

    @property
    def fields(self) -> list[str]:
        """The field names of an extracted record."""
        return [*self.cells, *self.attributes]

    def may_fit(self, html: str) -> bool:
        """Return False if the page lacks the container's id or class, so parsing can be skipped."""
        id_or_class = "".join(re.split("[.#]", self.container)[1:2])
        return id_or_class in html or id_or_class in _decode_entities(html)

    def records(self, page: ParsedPage) -> list[dict]:
        """Extract one record per row, or none at all if a missing cell signals a layout change."""
        containers = page.find(page.document, self.container)
        rows = list(containers if self.every_container else islice(containers, 1))
        for selector in self.rows:
            rows = list(
                dict.fromkeys(row for root in rows for row in page.find(root, selector))
            )
        records = []
        for row in rows:
            record = {
                name: row.attributes.get(attr) for name, attr in self.attributes.items()
            }
            for name, selector in self.cells.items():
                cell = next(page.find(row, selector), None)
                if cell is None:
                    return []
                record[name] = page.text(cell)
            records.append(record)
        return records


@dataclass(frozen=True)
class NumericFallbackLayout:
    """A fallback for unknown layouts that extracts one record per text node containing a digit.

    The node's text goes in the field named by ``number``. The ``context`` fields take the first
    non-empty element texts under the node's grandparent, which are assumed to describe the same item.
    """

    name: str
    number: str
    context: tuple[str, ...]

    @property
    def fields(self) -> list[str]:
        """The field names of an extracted record."""
        return [self.number, *self.context]

    def may_fit(self, html: str) -> bool:
        """Return True, since the fallback applies to any page."""
        return True

    def records(self, page: ParsedPage) -> list[dict]:
        """Extract best-effort records in document order."""
        context_by_parent, records = {}, []
        for text, element in zip(page.texts, page.owners):
            if element.parent is None or not _DIGIT.search(text):
                continue
            if element.parent not in context_by_parent:
                nearby_texts = filter(
                    None, map(page.text, page.descendants(element.parent))
                )
                context_by_parent[element.parent] = dict(
                    zip(self.context, nearby_texts)
                )
            records.append({self.number: text, **context_by_parent[element.parent]})
        return records


def extract_records(
    pages_df: DataFrame, layouts: Sequence[Layout | NumericFallbackLayout]
) -> DataFrame:
    """Parse each page's ``html`` once and extract records with the first layout that finds any.

    Returns the other columns of ``pages_df`` plus ``layout``, ``row_pos`` (1-based) and the fields
    as strings. A page that matches no layout produces one row with these null and ``html`` retained.
    Each worker holds a few megabytes of pages at a time, but a larger page is still loaded whole.
    """
    limit_arrow_batches(pages_df.sparkSession, _PAGE_BYTES_PER_BATCH)
    passthrough_cols = [name for name in pages_df.columns if name != "html"]
    string_cols = [
        "layout",
        *dict.fromkeys(name for layout in layouts for name in layout.fields),
        "html",
    ]
    record_schema = pa.schema(
        [("row_pos", pa.int32()), *((name, pa.string()) for name in string_cols)]
    )

    def parse_page(content: bytes | None, tag_cache: dict) -> list[dict]:
        html = None if content is None else content.decode(errors="replace")
        candidate_layouts = [
            layout for layout in layouts if html and layout.may_fit(html)
        ]
        page = ParsedPage(html, tag_cache) if candidate_layouts else None
        for layout in candidate_layouts:
            if records := layout.records(page):
                for position, record in enumerate(records, 1):
                    record.update(layout=layout.name, row_pos=position)
                return records
        return [{"html": html}]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tag_cache = {}
            indexed_records = (
                (page_index, record)
                for page_index, html in enumerate(batch["html"])
                for record in parse_page(html.as_py(), tag_cache)
            )
            for page_indices, records in _batch_by_text_size(indexed_records):
                extracted = pa.RecordBatch.from_pylist(records, record_schema)
                columns = [
                    batch[name].take(page_indices) for name in passthrough_cols
                ] + extracted.columns
                yield pa.record_batch(
                    columns, names=passthrough_cols + record_schema.names
                )

    output_schema = StructType(
        [pages_df.schema[name] for name in passthrough_cols]
    ).add("row_pos", "integer")
    for name in string_cols:
        output_schema.add(name, "string")
    # Pass pages as binary so that invalid UTF-8 is repaired only once, during decoding.
    return pages_df.withColumn("html", F.col("html").cast("binary")).mapInArrow(
        extract_batches, output_schema
    )


def _batch_by_text_size(
    indexed_records: Iterator[tuple[int, dict]],
) -> Iterator[tuple[list[int], list[dict]]]:
    """Batch records by text size, since fallback records can repeat a page's text many times."""
    page_indices, records, char_count = [], [], 0
    for page_index, record in indexed_records:
        page_indices.append(page_index)
        records.append(record)
        char_count += sum(
            len(value) for value in record.values() if isinstance(value, str)
        )
        if char_count >= _CHARACTERS_PER_BATCH:
            yield page_indices, records
            page_indices, records, char_count = [], [], 0
    if records:
        yield page_indices, records
