"""JSON column expressions.

Documents are parsed once into a variant; integer fields are read only when
the JSON value really is an integer. The minified form removes white space
outside string literals with one regex pass, so keys keep their order and
numbers keep their spelling (``1.50`` stays ``1.50``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string literal (kept, as group 1) or a run of JSON white space (dropped).
_STRING_OR_SPACE = r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+'


def parsed(doc: Column) -> Column:
    """An object with the parsed document as its field ``v``; null unless the whole text is one JSON value.

    The parser ignores what follows a value, so the text has to fit into both an object and an array.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]")))
    return F.when(in_array.isNotNull(), F.try_parse_json(F.concat(F.lit('{"v":'), doc, F.lit("}"))))


def json_int_field(doc: Column, key: str) -> Column:
    """The top-level ``key`` of a JSON object as a whole number, else null."""
    v = F.try_variant_get(parsed(doc), "$.v", "variant")
    field = F.try_variant_get(v, f"$.{key}", "variant")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    is_int = F.schema_of_variant(field).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_object & is_int, F.try_variant_get(v, f"$.{key}", "bigint"))


def json_field(doc: Column, path: str, type_name: str) -> Column:
    """A typed value at a JSON path; null when absent or not convertible."""
    return F.try_variant_get(parsed(doc), "$.v" + path.removeprefix("$"), type_name)


def json_minify(doc: Column) -> Column:
    """JSON text without insignificant white space; null when it does not parse."""
    return F.when(parsed(doc).isNotNull(), F.regexp_replace(doc, _STRING_OR_SPACE, "$1"))
