"""JSON expressions for recovering records from chat-model replies.

Everything here is a built-in Spark expression, so reply decoding runs inside
whole-stage code generation with no Python in the loop.

Spark's JSON readers are lenient: they accept trailing text after a value,
single quotes and NaN by default, and with partial results they skip a broken
nested value and keep parsing. ``json_valid`` therefore asks two wrapped
parses with strict options. A text passes only when ``[<text>,true]`` is a
two-element array ending in ``true`` and ``{"v":<text>,"k":true}`` reaches its
``k`` member. The array parse rejects any syntax error inside the value; the
only way to fool it is text shaped ``value,true]...``, and that text cannot
continue the object wrapper, whose next token must be a quoted key.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parley.functions.text import col_

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Method 1 of reply recovery: the body of the first Markdown fence tagged
# lower-case json followed directly by LF, up to the nearest LF + fence.
FENCED_JSON_PATTERN = r"(?s)```json\n(.*?)\n```"

REPEATED_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let variant decoding keep the last value of a repeated object key.

    JSON readers commonly resolve ``{"k":1,"k":2}`` to its last value, and the
    replies are decoded that way. Spark's variant parser refuses repeated keys
    unless this session setting is on.
    """
    if spark.conf.get(REPEATED_KEYS_CONF, "false").lower() != "true":
        spark.conf.set(REPEATED_KEYS_CONF, "true")


def json_valid(c) -> Column:
    """True when the text is exactly one strict JSON value, optionally wrapped
    in white space; repeated object keys are allowed. False for NULL."""
    c = col_(c)
    in_array = F.from_json(F.concat(F.lit("["), c, F.lit(",true]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(
        F.concat(F.lit('{"v":'), c, F.lit(',"k":true}')), "v string, k boolean", STRICT_JSON
    )
    ok = (
        (F.size(in_array) == 2)
        & (F.element_at(in_array, 2) == F.lit("true"))
        & (in_object.getField("k") == F.lit(True))
    )
    return F.coalesce(ok, F.lit(False))


# The text up to a number, whole strings included, and the number. Each match
# starts where the last one ended, so digits inside a string are never taken.
_NEXT_NUMBER = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
_NUMBER_MARK = r"\u0001\u0002"


def quote_numbers(c) -> Column:
    """Valid JSON text with every number turned into a marked string. JSON
    readers print numbers their own way (0.50 becomes 0.5, 1e3 becomes 1000.0);
    read like this and passed through ``unquote_numbers``, they stay as written."""
    # the mark's backslashes are doubled for the replacement syntax
    return F.regexp_replace(col_(c), F.lit(_NEXT_NUMBER), F.lit('$1"' + _NUMBER_MARK.replace("\\", "\\\\") + '$2"'))


def unquote_numbers(c) -> Column:
    """Undo ``quote_numbers`` in a value read from its result: a number itself,
    or the numbers inside an array's or object's JSON text."""
    marked = '^\x01\x02|"' + _NUMBER_MARK.replace("\\", "\\\\") + '([^"]*)"'
    return F.regexp_replace(col_(c), F.lit(marked), F.lit("$1"))


def json_root_kind(c) -> Column:
    """JSON type of a valid JSON text: its first non-blank character decides.

    Returns array, object, string, boolean, null or number.
    """
    first = F.regexp_extract(col_(c), r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(first == "[", "array")
        .when(first == "{", "object")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .when(first != "", "number")
    )


def fenced_json(reply) -> Column:
    """Text of the first fence tagged json, taken exactly; NULL without one."""
    reply = col_(reply)
    return F.when(reply.rlike(FENCED_JSON_PATTERN), F.regexp_extract(reply, FENCED_JSON_PATTERN, 1))


def bracket_candidate(reply) -> Column:
    """Method 2 of reply recovery.

    From the first ``[`` of the reply through the last ``]`` of the first line
    (split at LF) that holds a ``]``. ``''`` when that end comes before the
    start; NULL when the reply has no ``[`` or no ``]``.
    """
    reply = col_(reply)
    start = F.instr(reply, "[")
    first_close = F.instr(reply, "]")
    next_lf = F.call_function("locate", F.lit("\n"), reply, first_close)
    line_end = F.when(next_lf == 0, F.length(reply)).otherwise(next_lf - 1)
    upto_line_end = reply.substr(F.lit(1), line_end)
    end = line_end - F.instr(F.reverse(upto_line_end), "]") + 1
    return (
        F.when((start == 0) | (first_close == 0), F.lit(None).cast("string"))
        .when(end < start, F.lit(""))
        .otherwise(reply.substr(start, end - start + 1))
    )


def variant_kind(v) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or
    null; SQL NULL for a missing value."""
    v = col_(v)
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def chat_reply(body, path: str = "$.choices[0].message.content") -> Column:
    """The string at ``path`` of a JSON response body, escapes decoded.

    NULL when the body is not strict JSON, the path is missing or the value
    there is not a string.
    """
    body = col_(body)
    value = F.variant_get(F.try_parse_json(body), path, "variant")
    return F.when(
        json_valid(body) & (F.schema_of_variant(value) == "STRING"),
        F.variant_get(value, "$", "string"),
    )


def json_long_at(body, path: str) -> Column:
    """The integer at ``path`` of a JSON text; NULL when absent, not strict
    JSON, or not a number written without fraction or exponent.

    The variant type alone cannot tell ``10`` from ``10.0`` (it stores both
    as an exact decimal of scale 0), so the number's printed text decides.
    """
    body = col_(body)
    value = F.variant_get(F.try_parse_json(body), path, "variant")
    text = F.get_json_object(body, path)
    integer = (variant_kind(value) == "number") & text.rlike(r"^-?[0-9]+$")
    return F.when(json_valid(body) & integer, text.try_cast("bigint"))
