"""Strict parsing of external JSON, and serialisation of the JSON that jobs publish.

`from_json` coerces `7` to `"7"` and ignores text after the closing brace, so it is only used on payloads
already validated by a regex. All other payloads are parsed as variants, which preserve each field's
JSON type but take about three times as long to read.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidwright.functions.times import ISO_MICROS

JSON_OPTIONS = {
    "timestampFormat": ISO_MICROS,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,30})?"

# For each data type: a regex matching its compact JSON form, and a SQL predicate that type-checks the variant `{0}`.
_IS_NUMBER_SQL = "schema_of_variant({0}) NOT IN ('STRING', 'BOOLEAN') AND abs(try_cast({0} AS double)) < double('inf')"
_TYPE_CHECKS = {
    "string": (_STRING, "schema_of_variant({0}) = 'STRING'"),
    "double": (_NUMBER, _IS_NUMBER_SQL),
    "array<string>": (
        rf"\[(?:{_STRING}(?:,{_STRING})*+)?\]",
        "schema_of_variant({0}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')",
    ),
    "map<string,double>": (
        rf"\{{(?:{_STRING}:{_NUMBER}(?:,{_STRING}:{_NUMBER})*+)?\}}",
        "forall(map_values(try_cast({0} AS map<string,variant>)), "
        f"item -> is_variant_null(item) OR {_IS_NUMBER_SQL.format('item')})",
    ),
}


def parse_compact(text_col: str, schema: Mapping[str, str]) -> Column:
    """Parse a compact JSON object with exactly the schema's fields, in order. Return null for anything else."""
    fields_pattern = ",".join(
        f'"{name}":{_TYPE_CHECKS[dtype][0]}' for name, dtype in schema.items()
    )
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
    return F.when(
        F.col(text_col).rlike(rf"\A\{{{fields_pattern}\}}\z"),
        F.from_json(text_col, ddl),
    )


def parse_document(text_col: str) -> Column:
    """Parse text that starts like a JSON object, with any formatting, into a variant for `members`.

    The text is wrapped in an array and followed by a sentinel, which forces the parser to consume all of it.
    The sentinel is the text's own SHA-256 digest, so it cannot occur in the text.
    """
    wrapped = f"""concat('[', {text_col}, ',"', sha2({text_col}, 256), '"]')"""
    return F.expr(rf"if({text_col} RLIKE r'\A\s*\{{', try_parse_json({wrapped}), NULL)")


def members(text_col: str, document_col: str, schema: Mapping[str, str]) -> Column:
    """Extract the schema's fields from a parsed document as a struct.

    Fields of the wrong type are null. The struct is null unless the document is a single JSON object.
    """
    fields = []
    for name, dtype in schema.items():
        value = f"variant_get({document_col}, '$[0].{name}')"
        fields.append(
            f"if({_TYPE_CHECKS[dtype][1].format(value)}, try_cast({value} AS {dtype}), NULL) AS {name}"
        )
    is_single_object = (
        f"try_variant_get({document_col}, '$[1]', 'string') = sha2({text_col}, 256)"
    )
    return F.expr(f"if({is_single_object}, struct({', '.join(fields)}), NULL)")


def to_json_message(**members: Column | str) -> Column:
    """Serialise the given fields as one line of JSON, with explicit nulls and UTC timestamps."""
    fields = [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in members.items()
    ]
    return F.to_json(F.struct(*fields), JSON_OPTIONS)
