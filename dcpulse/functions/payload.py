"""Column expressions that read fields out of raw JSON telemetry payloads.

Raw feeds land as one JSON text per row. Silver tables read the string forms of
all fields in one pass (``from_json``), since taking them out of a VARIANT one by one
costs more than the parse. Only a text that this leaves in doubt is parsed into a
VARIANT (``try_parse_json``). All of the work stays inside Spark's JVM expressions;
no Python runs per row.

Field rules shared by every feed:

* Only texts that parse as a JSON *object* become silver rows.
* Keys are case-sensitive. A missing key or a JSON null gives NULL.
* Text fields keep a JSON string exactly; a JSON number or boolean gives its
  JSON text; arrays and objects give NULL.
* Number fields accept a JSON number, or a JSON string holding a decimal
  number, as DOUBLE; anything else is NULL.
* Whole-number fields (epoch milliseconds) accept an integer, plain or quoted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A JSON number as rendered by a VARIANT cast to string, or a quoted decimal.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# An integer, plain or quoted.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
# ISO-8601 wall-clock time in UTC: date, 'T' or one space, time, an optional
# fraction of 1 to 6 digits and an optional trailing 'Z'.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"
# Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999

# Reasons a raw text is turned away before the silver layer.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


_JSON_SPACE = " \t\n\r"
_HASH = "text hash"
# Begins like a container, a quoted infinity, or a number with a fraction or exponent.
_WRITTEN_OTHERWISE = r'^([{\["]|-?[0-9]+[.eE])'


def parse_payload(raw: Column | str) -> Column:
    """Parse a text into a VARIANT array of its JSON value and the text's hash; NULL when it is not valid JSON.

    The parser stops after the first complete value. With the hash behind it and
    brackets around both, text that trails the value can't go unnoticed:
    see :func:`reject_reason`. Fields are read with the functions below.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def read_strings(raw: Column, keys: list[str]) -> Column:
    """Read the string forms of an object's fields in one pass, for :func:`plain_strings` to take.

    As in :func:`parse_payload` the text's hash comes behind it, so that trailing text shows.
    """
    strings = ", ".join(f"`{key}`: STRING" for key in [*keys, _HASH])
    pair = F.concat(F.lit("["), raw, F.lit(f',{{"{_HASH}":"'), F.xxhash64(raw).cast("string"), F.lit('"}]'))
    return F.from_json(pair, f"ARRAY<STRUCT<{strings}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def plain_strings(read: Column, raw: Column, numbers: list[str], others: list[str]) -> tuple[Column, Column]:
    """The struct of string forms that :func:`read_strings` found, and whether they can be relied on.

    They can't when the text is not one JSON object, when a field of ``others`` may hold a
    container or a number with a fraction or exponent, whose string form depends on how it was
    written, or when one of ``numbers`` is a negative zero, which a VARIANT holds as zero.
    """
    strings = F.get(read, F.lit(0))
    sure = strings.isNotNull() & (F.get(read, F.lit(1))[_HASH] == F.xxhash64(raw).cast("string"))
    doubts = [strings[key].rlike(_WRITTEN_OTHERWISE) for key in others] + [strings[key] == "-0.0" for key in numbers]
    for doubt in doubts:
        sure = sure & ~F.coalesce(doubt, F.lit(False))
    return strings, F.coalesce(sure, F.lit(False))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, as JSON allows; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def reject_reason(raw: Column | str, v: Column | None = None) -> Column:
    """'not_json', 'not_object', or NULL for a text that is one JSON object."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    v = parse_payload(raw) if v is None else v
    complete = F.coalesce(F.try_variant_get(v, "$[1]", "bigint") == F.xxhash64(raw), F.lit(False))
    opens = raw.startswith("{") | F.ltrim(raw, F.lit(_JSON_SPACE)).startswith("{")
    return F.when(~complete, F.lit(NOT_JSON)).when(~opens, F.lit(NOT_OBJECT))


def is_object(raw: Column | str, v: Column | None = None) -> Column:
    """True when a raw text is one complete JSON object."""
    return reject_reason(raw, v).isNull()


def json_path(key: str) -> str:
    """Where a parsed payload holds a key of its object."""
    return "$[0]." + key if key.isidentifier() else '$[0]["' + key + '"]'


def field_string(v: Column, key: str) -> Column:
    """The raw string form of a field: strings as they are, other values as JSON text."""
    return F.try_variant_get(v, json_path(key), "string")


def text_from_string(s: Column, v: Column, key: str, raw: Column) -> Column:
    """Apply the text rule to a field's string form ``s``: arrays and objects give NULL, numbers their JSON text.

    A VARIANT keeps a number's value but not how it was written (``1.50``), so
    that is looked up in the raw text. Only values that begin like a number or a
    container pay for these checks.
    """
    kind = F.schema_of_variant(F.variant_get(v, json_path(key), "variant"))
    written = F.regexp_extract_all(raw, F.lit(rf'"{re.escape(key)}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == s.try_cast("double"))
    checked = (
        F.when(s.substr(1, 1).isin("{", "[") & kind.rlike("^(OBJECT|ARRAY)"), F.lit(None).cast("string"))
        .when(s.rlike(NUMBER_PATTERN) & kind.rlike("^(DECIMAL|DOUBLE)"), F.coalesce(F.try_element_at(same, F.lit(-1)), s))
        .otherwise(s)
    )
    return F.when(s.substr(1, 1).isin(*"{[-0123456789"), checked).otherwise(s)


def field_text(v: Column, key: str, raw: Column | str = "raw_payload") -> Column:
    """A field as text: strings exactly, numbers and booleans as JSON text."""
    return text_from_string(field_string(v, key), v, key, F.col(raw) if isinstance(raw, str) else raw)


def number_from_string(s: Column) -> Column:
    """Apply the number rule to a field's string form: a JSON number or a decimal string."""
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def whole_number_from_string(s: Column) -> Column:
    """Apply the whole-number rule to a field's string form: an integer, plain or quoted."""
    return F.when(s.rlike(WHOLE_NUMBER_PATTERN), s.try_cast("bigint"))


def field_number(v: Column, key: str) -> Column:
    """A field as DOUBLE: a JSON number or a string holding a decimal number."""
    return number_from_string(field_string(v, key))


def field_whole_number(v: Column, key: str) -> Column:
    """A field as BIGINT: an integer, plain or quoted; anything else NULL."""
    return whole_number_from_string(field_string(v, key))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (UTC) to a timestamp; small values are taken literally, those beyond the year 9999 give NULL."""
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms))


def iso_utc_timestamp(text: Column) -> Column:
    """Parse the power meters' zone-less ISO-8601 UTC text; NULL when malformed."""
    normal = F.concat(
        F.regexp_replace(F.regexp_replace(text, "Z$", ""), " ", "T"), F.lit("Z")
    )
    return F.when(text.rlike(ISO_TIME_PATTERN), normal.try_cast("timestamp"))
