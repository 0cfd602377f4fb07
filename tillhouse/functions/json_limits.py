"""Sanitize well-formed JSON to fit the limits of Spark's parser.

The parser rejects an entire document if it contains a 1,000-digit number, a 50,000-character
field name or a value nested 1,000 levels deep.
"""

import json
import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NESTING_DEPTH = 32
MAX_FIELD_NAME_LENGTH = 10_000

# Matches a string (with its colon, if a field name), a bracket, or a number of 100+ characters.
_TOKEN_PATTERN = re.compile(
    r'("(?:[^"\\]++|\\.)*+"?(?:[ \t\r\n]*+:)?|[][{}]|[-0-9][-+.eE0-9]{99,}+)'
)


def sanitize_json(text: Column) -> Column:
    """Rewrite JSON so that Spark can parse it, returning null for malformed input.

    Long numbers are rounded to the nearest double, containers deeper than ``MAX_NESTING_DEPTH``
    are emptied, and field names longer than ``MAX_FIELD_NAME_LENGTH`` are replaced by their hash.
    This runs as a Python UDF, so pass null for values that Spark can already parse.
    """

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        results = [
            _rewrite_json(value.as_py()) if value.is_valid else None for value in batch
        ]
        return pa.array(results, pa.string())

    return F.arrow_udf(rewrite_batch, "string")(F.make_valid_utf8(text))


def is_json_object(text: str) -> bool:
    """Return whether ``text`` is exactly one well-formed JSON object, at any nesting depth."""
    try:
        return isinstance(_parse(text), dict)
    except RecursionError:
        return is_json_object(_rewrite_json(text) or "")
    except ValueError:
        return False


def _rewrite_json(text: str) -> str | None:
    """Rewrite a JSON string to fit the parser limits, or return None if it is malformed.

    Fragments are validated before replacement, innermost first, to avoid deep recursion.
    """
    stack = [[]]
    try:
        for index, fragment in enumerate(_TOKEN_PATTERN.split(text)):
            if fragment in ("[", "{"):
                stack.append([])
            elif fragment in ("]", "}") and len(stack) > 1:
                fragment = "".join(stack.pop()) + fragment
                if len(stack) > MAX_NESTING_DEPTH:
                    fragment = "{}" if isinstance(_parse(fragment), dict) else "[]"
            elif index % 2:
                fragment = _shorten_token(fragment)
            stack[-1].append(fragment)
        (document,) = map("".join, stack)
        _parse(document)
    except ValueError:
        return None
    return document


def _shorten_token(token: str) -> str:
    if not token.startswith('"'):
        return f" {_parse(token)!r} ".replace("inf", "1e999")
    if token.endswith(":") and len(token) > MAX_FIELD_NAME_LENGTH:
        return f'"{sha256(ascii(_parse(token[:-1])).encode()).hexdigest()}":'
    return token


def _parse(text: str) -> object:
    # ``parse_constant=int`` rejects NaN and Infinity, which ``json.loads`` accepts by default.
    return json.loads(text, parse_int=float, parse_constant=int)
