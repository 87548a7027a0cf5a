"""Reading JSON texts through Spark's variant type.

``try_parse_json`` gives null for invalid text, so a bad payload or answer
drops out without failing the job.  Typed accessors check the JSON type first:
a variant cast would otherwise turn the text ``"100"`` into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(x) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(x), r"^\s+|\s+$", "")


def strip_code_fence(text) -> Column:
    """Trimmed text; when it starts with a code fence, the first fenced block
    without a leading ``json`` tag."""
    t = strip_ws(text)
    inner = strip_ws(F.regexp_replace(F.split_part(t, F.lit("```"), F.lit(2)), r"^json", ""))
    return F.when(t.startswith("```"), inner).otherwise(t)


def parse(text) -> Column:
    return F.try_parse_json(_col(text))


def json_type(v: Column) -> Column:
    """Type name of a variant value (``OBJECT...``, ``ARRAY...``, ``BIGINT`` ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return v.isNotNull() & json_type(v).startswith("OBJECT")


def is_array(v: Column) -> Column:
    return v.isNotNull() & json_type(v).startswith("ARRAY")


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def number(v: Column, path: str = "$") -> Column:
    """A JSON number as double; null for any other type or when absent."""
    x = field(v, path)
    return F.when(json_type(x).rlike(NUMERIC_TYPES), F.try_variant_get(x, "$", "double"))


def integer(v: Column, path: str = "$") -> Column:
    """A JSON integer as bigint; null for fractions, texts and other types."""
    x = field(v, path)
    return F.when(json_type(x).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))


def text(v: Column, path: str = "$") -> Column:
    """A JSON value as text (strings unquoted); null when absent or JSON null."""
    x = field(v, path)
    return F.when(json_type(x) != "VOID", F.try_variant_get(x, "$", "string"))


def string(v: Column, path: str = "$") -> Column:
    """A JSON string; null for any other type or when absent."""
    x = field(v, path)
    return F.when(json_type(x) == "STRING", F.try_variant_get(x, "$", "string"))


def whole(v: Column, path: str = "$") -> Column:
    """A JSON number as bigint, its fraction cut off; null for any other type or when absent."""
    x = field(v, path)
    return F.when(json_type(x).rlike(NUMERIC_TYPES), F.try_variant_get(x, "$", "decimal(38,9)").try_cast("bigint"))


def items(v: Column, path: str = "$") -> Column:
    """Elements of a JSON array as ``array<variant>``; null when not an array."""
    x = field(v, path)
    return F.when(is_array(x), F.try_variant_get(x, "$", "array<variant>"))


def number_fields(v: Column) -> Column:
    """The numeric members of a JSON object as ``map<string,double>``.

    One pass over the object's members; reading many metrics from it is then
    a map lookup each, which keeps generated code small."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    numeric = F.map_filter(members, lambda k, x: json_type(x).rlike(NUMERIC_TYPES))
    return F.transform_values(numeric, lambda k, x: F.try_variant_get(x, "$", "double"))
