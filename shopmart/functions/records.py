"""Strict parsing of a single CSV or JSON record stored in a string column.

Spark's parsers are too permissive for feeds whose malformed records must be quarantined: they
repair stray quotes and ignore anything after the first JSON value. These wrappers return null
for any record that is not fully well-formed.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.functions import ColumnOrName, as_column

# One CSV field: either fully quoted with inner quotes doubled, or free of quotes and commas.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Captures the text before the next number outside a string, then the number itself.
_NEXT_JSON_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})'
# Randomly generated per process so that producers cannot inject it into a string.
_NUMBER_MARKER = f"n{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_csv_fields(text: ColumnOrName, field_count: int) -> Column:
    """Parse a CSV record into exactly ``field_count`` unquoted fields, or null if malformed."""
    text = as_column(text)

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_CSV_FIELD}),")
    )
    fields = F.when(text.contains('"'), F.transform(raw_fields, unquote))
    is_well_formed = text.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{field_count - 1}}}\z"
    )
    return F.when(is_well_formed, fields.otherwise(F.split(text, ",")))


def parse_json_object(
    text: ColumnOrName, fields_ddl: str, number_mark: str | None = None
) -> Column:
    """Parse exactly one JSON object with schema ``fields_ddl``, returning null for other input.

    The text must be valid both as the only element of an array and as the value of an object
    field. Trailing content may close one of these envelopes, but then invalidates the other.

    Spark reformats numbers when parsing. If ``number_mark`` is set, each number is instead read
    as a string in its original form, with the marker at both ends.
    """

    def unwrap(envelope: Column) -> Column:
        return F.when(
            envelope["broken"].isNull() & envelope["closed"], envelope["value"]
        )

    value = text = as_column(text)
    if number_mark is not None:
        value = F.regexp_replace(
            text, _NEXT_JSON_NUMBER, f'$1"{number_mark}$2{number_mark}"'
        )
    wrapped = F.concat(F.lit('{"value":'), value, F.lit(',"closed":true}'))
    schema = f"value struct<{fields_ddl}>, closed boolean, broken string"
    # Bind the envelope to a lambda variable so it is parsed once, not per reference in unwrap.
    parsed = F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
    return F.when(
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, parsed
    )


def extract_json_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Extract JSON fields: strings unescaped, other values as JSON with number formats intact."""

    def strip_markers(parsed: Column) -> Column:
        pattern = f'"{_NUMBER_MARKER}|{_NUMBER_MARKER}"?'
        fields = [
            F.regexp_replace(parsed[name], pattern, "").alias(name)
            for name in field_names
        ]
        return F.when(parsed.isNotNull(), F.struct(*fields))

    fields_ddl = ", ".join(f"`{name}` string" for name in field_names)
    return F.transform(
        F.array(parse_json_object(text, fields_ddl, _NUMBER_MARKER)), strip_markers
    )[0]


def is_json_container(value: Column) -> Column:
    """Check whether a variant value is a JSON object or array."""
    return F.coalesce(F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.lit(False))


def extract_json_string(text: ColumnOrName, field_name: str) -> Column:
    """Return a top-level field of a valid JSON object if it is a string, otherwise null."""
    text = as_column(text)

    def string_or_null(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    # Skip parsing unless the field name appears literally or could be Unicode-escaped.
    may_contain_field = text.contains(f'"{field_name}"') | text.contains("\\u")
    field = parse_json_object(text, f"`{field_name}` variant")[field_name]
    return F.when(may_contain_field, F.transform(F.array(field), string_or_null)[0])
