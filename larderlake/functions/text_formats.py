"""Column expressions for parsing the CSV and JSON dialects of the landing files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from larderlake.functions.columns import ColumnOrName, as_column

# Standard JSON only; by default Spark also accepts single quotes and NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# RFC 4180 quoting: embedded quotes are doubled, and a backslash is not an escape character.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
# Require decimal notation. A cast alone would also accept 5d, 0x1p3, Inf and NaN.
_NUMBER_PATTERNS = {
    "int": r"\A[+-]?\d+\z",
    "double": r"\A *[+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)? *\z",
}
_END_SENTINEL = "end of the landing document"


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def csv_field_count(line: ColumnOrName) -> Column:
    """Count the fields in a CSV line, including a trailing empty field."""
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    regex_count = F.regexp_count(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN))
    return F.when(as_column(line).contains('"'), regex_count).otherwise(comma_count + 1)


def csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV line with any number of fields, removing their enclosing quotes."""
    return F.transform(split_csv(line), _unquote)


def split_csv(line: ColumnOrName) -> Column:
    """Split a CSV line into raw fields. Unlike Spark's parser, this has no ``maxColumns`` limit."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(as_column(line).contains('"'), regex_fields).otherwise(
        F.split(line, ",")
    )


def extract_csv_columns(
    fields: ColumnOrName, indices: Mapping[str, Column | int]
) -> dict[str, Column]:
    """Extract named columns from :func:`split_csv` by 0-based index; null if missing or empty."""
    values = {name: _unquote(F.get(fields, index)) for name, index in indices.items()}
    return {name: F.when(value != "", value) for name, value in values.items()}


def cast_columns(types: Mapping[str, str]) -> dict[str, Column]:
    """Cast string columns to their declared types; invalid or non-finite numbers become null."""

    def cast_column(text: Column, data_type: str) -> Column:
        if data_type == "string":
            return text
        number = text.try_cast(data_type)
        is_finite = F.abs(number.cast("double")) < float("inf")
        return F.when(text.rlike(_NUMBER_PATTERNS[data_type]) & is_finite, number)

    return {
        name: cast_column(F.col(name), data_type) for name, data_type in types.items()
    }


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    """Remove the BOM (U+FEFF) that many Windows programs write at the start of a file."""
    text = as_column(text)
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one well-formed JSON value.

    Spark's parser stops after the first value. Wrapping the text in an array that ends with a
    sentinel forces it to parse the whole input, which detects trailing content.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    trailing_elements = F.slice(
        F.from_json(wrapped, "array<string>", JSON_OPTIONS), 2, 2
    )
    return trailing_elements.eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def as_json_array(document: ColumnOrName) -> Column:
    """Wrap a JSON document in a single-element array unless it is already an array."""
    document = as_column(document)
    wrapped = F.concat(F.lit("["), document, F.lit("]"))
    return F.when(document.rlike(r"\A\s*\["), document).otherwise(wrapped)


def contains_only_json_objects(document: ColumnOrName) -> Column:
    """Return whether the document is one well-formed JSON object or an array of only objects."""
    # Parse elements as structs to distinguish objects from strings that contain serialized objects.
    json_array = as_json_array(F.when(is_json(document), as_column(document)))
    structs = F.from_json(json_array, "array<struct<any_field: string>>")
    return F.forall(structs, lambda element: element.isNotNull()).eqNullSafe(True)


def json_elements(document: ColumnOrName) -> Column:
    """Return the records of a well-formed document as an array of JSON strings."""
    return F.from_json(as_json_array(document), "array<string>")
