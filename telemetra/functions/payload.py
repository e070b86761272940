"""Decode a payload ``{"dt": "yyyyMMddHHmmss", "value": ...}`` into reading columns.

The payload is parsed once, as ``[<payload>]``, into a VARIANT.  It is one
strict JSON document exactly when that parses and holds one element: single
quotes, trailing text, truncation and the empty string all fail.  Members are
read from that element only when it is an object; a repeated key keeps its
last value (``spark.sql.variant.allowDuplicateKeys``).

Rules for the two members:

* ``dt`` -- missing or JSON null: the arrival time is the event time.  Otherwise
  its text (a string's characters, a number's digits) must be 14 ASCII digits
  forming a real UTC time ``yyyyMMddHHmmss``, else the time is bad.
* ``value`` -- numeric when it is a JSON number of at least 0, or a JSON string
  of only digits and dots that reads as a number.  A digits-and-dots string
  that is no number (``1.2.3``, ``.``) is a bad number.  Anything else that is
  present and not null becomes the text ``message``: a string's exact
  characters, or the compact JSON of a negative number, boolean, object or array
  (members in the payload's own order).
  A number beyond the range of a double is the text ``Infinity`` or ``-Infinity``.

With ``signed``, numbers below 0 (also as a string of ``-``, digits and dots) set
``value`` too.  Their text stays in ``message``, which tells them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest text reading a channel stores, in characters.
MESSAGE_MAX_LENGTH = 256
#: Event time layout inside payloads (``yyyyMMddHHmmss``, UTC).
EVENT_TIME_DIGITS = 14

_DIGITS_AND_DOTS = r"\A[0-9.]+\z"
_BELOW_ZERO = r"\A-[0-9.]+\z"
_FOURTEEN_DIGITS = r"\A[0-9]{14}\z"
_OPENS_OBJECT = r"\A[ \t\r\n]*\{"
_NUMBER_START = "-0123456789"
_NOT_BLANK = r"[^ \t\r\n]"
#: A JSON string, or what compact JSON leaves out: white space, and zeros that end a decimal.
_STRING_OR_PADDING = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]++|(\.[0-9]*[1-9])0+(?![0-9])|\.0+(?![0-9])'

#: A member whose value is an object or array; a string may hold the same characters.
_NESTED_MEMBER = r":[ \t\r\n]*[\[{]"

_DOC = "_doc"
_NESTED = "_nested"


def parsed_document(payload: Column) -> Column:
    """VARIANT array holding the payload's JSON document(s), or NULL if unparsable."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))


def is_one_document(doc: Column, text: Column) -> Column:
    """Whether ``text``, parsed as ``doc`` by :func:`parsed_document`, is exactly one JSON document.

    ``[<text>]`` parses to an array; exactly one document means a second
    element is absent and the text is not blank.  A text that closes the
    array itself (``{"value":1}] junk``) fails to parse as an object's member.
    """
    alone = F.when(text.contains("]"), F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()).otherwise(True)
    return doc.isNotNull() & F.try_variant_get(doc, "$[1]", "variant").isNull() & text.rlike(_NOT_BLANK) & alone


def _document_members(doc: Column, payload: Column) -> Column:
    """Whether the payload is one document, ``dt`` as text, and ``value`` as a VARIANT.

    ``dt`` is read as text: a string's characters or a number's digits; missing
    and JSON null give NULL.  The text of ``20240115103000.0`` has lost its
    point, so a payload with such digits is asked for the member's type.
    """
    dt_text = F.try_variant_get(doc, "$[0].dt", "string")
    is_decimal = F.schema_of_variant(F.try_variant_get(doc, "$[0].dt", "variant")).startswith("DECIMAL")
    pointed = F.when(payload.contains(F.concat(dt_text, F.lit("."))), is_decimal)
    return F.struct(
        is_one_document(doc, payload).alias("_json"),
        F.when(pointed, F.concat(dt_text, F.lit(".0"))).otherwise(dt_text).alias("_dt_str"),
        F.try_variant_get(doc, "$[0].value", "variant").alias("_v"),
    )


def _value_forms(value: Column, dt_text: Column) -> Column:
    """Compact JSON text and string form of ``value``, and the event time the ``dt`` digits spell."""
    return F.struct(
        F.to_json(value).alias("_v_json"),
        F.try_variant_get(value, "$", "string").alias("_v_str"),
        F.when(dt_text.rlike(_FOURTEEN_DIGITS), _digits_to_time(dt_text)).alias("_dt_time"),
    )


def _digits_to_time(text: Column) -> Column:
    """UTC time of 14 digits ``yyyyMMddHHmmss``; NULL unless every field is in range.

    Field arithmetic is about twice as fast as a pattern parser.  Year 0 and
    second 60 (which ``make_timestamp`` would roll into the next minute) are
    rejected.
    """

    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    year, second = field(1, 4), field(13, 2)
    return F.when(
        (year > 0) & (second < 60),
        F.try_make_timestamp(year, field(5, 2), field(7, 2), field(9, 2), field(11, 2), second),
    )


def _nested_text(payload: Column) -> Column:
    """Compact JSON text of member ``value`` with its members in the order given, if it is an object or array."""
    text = F.regexp_replace(F.from_json(payload, "value string")["value"], _STRING_OR_PADDING, "$1$2")
    return F.when(payload.rlike(_NESTED_MEMBER), text)


def decode_payload(df: DataFrame, payload: str = "payload", arrival: str = "dt", signed: bool = False) -> DataFrame:
    """Add ``is_json, is_object, dtread, time_ok, value, number_ok, message, too_long``.

    The parse and the member extracts are produced by a one-row ``inline``, a
    generator: Catalyst cannot push later filters beneath it, so each payload is
    parsed exactly once however many columns and filters use the result.
    ``dtread``/``value``/``message``/``time_ok``/``number_ok`` are NULL when the
    payload is not JSON; callers route those deliveries by ``is_json`` first.
    """
    p = F.col(payload)
    # from_json has no generated code. Beneath the generators it leaves all that follows in one generated stage.
    parsed = df.withColumns({_DOC: parsed_document(p), _NESTED: _nested_text(p)})
    # Two one-row generators: Catalyst cannot push later filters beneath them,
    # so the parse and each member extraction run once per delivery.
    members = parsed.select("*", F.inline(F.array(_document_members(F.col(_DOC), p)))).drop(_DOC)
    staged = members.select("*", F.inline(F.array(_value_forms(F.col("_v"), F.col("_dt_str"))))).drop("_v")

    is_json = F.col("_json")
    is_object = is_json & p.rlike(_OPENS_OBJECT)

    # Event time: missing or null dt falls back to arrival.
    dt_absent = F.col("_dt_str").isNull()
    dtread = F.when(dt_absent, F.col(arrival)).otherwise(F.col("_dt_time"))
    time_ok = dt_absent | F.col("_dt_time").isNotNull()

    # Value, typed by the first character of its JSON text.
    v_json = F.col("_v_json")
    v_first = F.substring(v_json, 1, 1)
    v_absent = v_json.isNull() | (v_json == F.lit("null"))
    v_is_string = F.coalesce(v_first == F.lit('"'), F.lit(False))
    v_is_number = F.coalesce(F.instr(F.lit(_NUMBER_START), v_first) > 0, F.lit(False))
    v_number = F.when(v_is_number, v_json.try_cast("double"))
    digits_and_dots = v_is_string & F.col("_v_str").rlike(_DIGITS_AND_DOTS)
    digits_number = F.when(digits_and_dots, F.col("_v_str").try_cast("double"))
    value = F.when(v_number >= 0, v_number).otherwise(digits_number)
    number_ok = ~(digits_and_dots & digits_number.isNull())
    message = (
        F.when(v_absent | value.isNotNull() | ~number_ok, F.lit(None).cast("string"))
        .when(v_is_string, F.col("_v_str"))
        # Shortest form: -100 and -1e-7, not -100.0 and -1.0E-7.
        .when(v_is_number, F.lower(F.regexp_replace(v_json, r"\.0(?=E|\z)", "")))
        .when(v_first.isin("{", "["), F.coalesce(_NESTED, v_json))
        .otherwise(v_json)
    )
    if signed:
        below_zero = F.when(v_is_string & F.col("_v_str").rlike(_BELOW_ZERO), F.col("_v_str").try_cast("double"))
        value = F.coalesce(value, v_number, below_zero)

    decoded = staged.select(
        *df.columns,
        is_json.alias("is_json"),
        F.coalesce(is_object, F.lit(False)).alias("is_object"),
        F.when(is_json, dtread).alias("dtread"),
        F.when(is_json, time_ok).alias("time_ok"),
        F.when(is_json, value).alias("value"),
        F.when(is_json, number_ok).alias("number_ok"),
        F.when(is_json, message).alias("message"),
    )
    return decoded.withColumn(
        "too_long", F.coalesce(F.length("message") > F.lit(MESSAGE_MAX_LENGTH), F.lit(False))
    )
