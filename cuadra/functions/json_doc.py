"""Reading payment documents.

A feed line is parsed once into a ``VARIANT``; every field is then read from it by path.
Variant keeps the difference between a key that is absent (SQL NULL) and a key whose
value is JSON null (a variant null), which the classification rules depend on.

``try_parse_json`` accepts a valid document followed by garbage, and rejects documents
with a repeated key. So a line is parsed wrapped, once in an array and once as an object
member: trailing text can escape at most one of the two wrappers, so only a complete,
valid JSON text parses in both.

The rare lines that fail are classified without leaving the JVM. The text JSON reader
accepts repeated keys, so a line that it reads completely (again under both wrappers) and
that doesn't parse as a variant has a repeated key.

Both readers rewrite decimal numbers (``1.50`` becomes ``1.5``). Where a text must keep its
numbers as written, they are turned into marked strings first and back afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The eleven payment paths the rules read, in document terms, with the flat column each
# one feeds.
PAYMENT_PATHS = [
    ("id", "$.id", "txn_id"),
    ("payer.identification.number", "$.payer.identification.number", "payer_id"),
    ("transaction_amount", "$.transaction_amount", "amount_text"),
    ("date_created", "$.date_created", "date_created"),
    ("description", "$.description", "description"),
    ("metadata", "$.metadata", "metadata_value"),
    ("operation_type", "$.operation_type", "operation_type"),
    ("status", "$.status", "status"),
    ("status_detail", "$.status_detail", "status_detail"),
    ("external_reference", "$.external_reference", "external_reference"),
    ("point_of_interaction.business_info.sub_unit", "$.point_of_interaction.business_info.sub_unit", "sub_unit"),
]

# Strict settings for the text JSON reader: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A private-use character that marks a number written as a string, and one that begins the
# stand-ins for either of them in documents that hold them.
MARK, ESCAPE = "\ue000", "\ue001"
# The strings and other text before the next number, and that number. Possessive groups
# keep the matcher from recursing, however long the document is.
_NEXT_NUMBER = r'(?s)\G((?:[^"\-0-9]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'

PARSE_STATUSES = ("null_raw", "invalid_json", "not_object", "duplicate_key", "ok")


def _wrapped(raw: Column) -> tuple[Column, Column]:
    return F.concat(F.lit("["), raw, F.lit("]")), F.concat(F.lit('{"k":'), raw, F.lit("}"))


def parse_document(raw: Column) -> Column:
    """The document as a variant when ``raw`` is one complete JSON text, else NULL."""
    as_array, as_member = _wrapped(raw)
    return F.when(F.try_parse_json(as_array).isNotNull(),
                  F.try_variant_get(F.try_parse_json(as_member), "$.k", "variant"))


def parse_status(raw: Column, doc: Column) -> Column:
    """'null_raw', 'invalid_json', 'not_object', 'duplicate_key' or 'ok' for each line."""
    starts_object = raw.rlike(r"^[ \t\n\r]*\{")
    as_array, as_member = _wrapped(raw)
    text_complete = (F.from_json(as_array, "array<string>", STRICT_JSON).isNotNull()
                     & F.from_json(as_member, "k string", STRICT_JSON)["k"].isNotNull())
    return (F.when(raw.isNull(), F.lit("null_raw"))
            .when(doc.isNotNull() & starts_object, F.lit("ok"))
            .when(doc.isNotNull(), F.lit("not_object"))
            .when(~text_complete, F.lit("invalid_json"))
            .when(~starts_object, F.lit("not_object"))
            .otherwise(F.lit("duplicate_key")))


def mark_numbers(raw: Column) -> Column:
    """Valid JSON text with its numbers as marked strings."""
    clear = raw
    for character in (MARK, ESCAPE):
        # An even number of backslashes before it stands for backslashes, not for the character.
        clear = F.regexp_replace(clear, rf"(?<!\\)((?:\\\\)*+)\\u[eE]{ord(character) & 0xFFF:03x}", f"$1{character}")
    clear = F.replace(F.replace(clear, F.lit(ESCAPE), F.lit(ESCAPE + "b")), F.lit(MARK), F.lit(ESCAPE + "a"))
    has_mark = raw.rlike(rf"[{MARK}{ESCAPE}]|\\u[eE]00[01]")
    return F.regexp_replace(F.when(has_mark, clear).otherwise(raw), _NEXT_NUMBER, f'$1"{MARK}$2"')


def unmark_numbers(text: Column) -> Column:
    """``text``, taken from a marked document, with the numbers as they were written."""
    plain = F.regexp_replace(text, f'"?{MARK}(-?[0-9][-+.0-9eE]*)"?', "$1")
    restored = F.replace(F.replace(plain, F.lit(ESCAPE + "a"), F.lit(MARK)), F.lit(ESCAPE + "b"), F.lit(ESCAPE))
    return F.when(text.contains(ESCAPE), restored).otherwise(plain)


def leaf(doc: Column, path: str) -> Column:
    """The value at ``path``: SQL NULL when a key is missing or a parent is not an object."""
    return F.try_variant_get(doc, path, "variant")


def leaf_state(value: Column) -> Column:
    return (F.when(value.isNull(), F.lit("absent"))
            .when(F.is_variant_null(value), F.lit("null"))
            .otherwise(F.lit("value")))


def kind_of_schema(schema: Column) -> Column:
    """JSON type named by a variant schema: string, number, boolean, object or array.

    NULL for an absent value (NULL schema) or a JSON null ('VOID').
    """
    return (F.when(schema.isNull() | (schema == "VOID"), F.lit(None).cast("string"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def leaf_kind(value: Column) -> Column:
    """JSON type of a present, non-null value: string, number, boolean, object or array."""
    return kind_of_schema(F.schema_of_variant(value))


def leaf_text(value: Column) -> Column:
    """Text of a scalar: a string's content, a number's digits; NULL for absent or null."""
    return F.try_variant_get(value, "$", "string")


def has_long_numbers(raw: Column) -> Column:
    """Whether a document may hold a number that a variant rounds: over 38 digits, or over 15 and an exponent."""
    return raw.rlike("[0-9.]{39}|[0-9.]{16}[eE]")


def exact_text(marked: Column, has_long: Column, value: Column, path: str) -> Column:
    """Like :func:`leaf_text`, but numbers that a variant rounds are given as written.

    ``marked`` is the document from :func:`mark_numbers`, where such a number is a string
    of the mark and its digits.
    """
    written = F.substring(F.get_json_object(marked, path), 2, 2**31 - 1)
    rounded = has_long & (F.schema_of_variant(value) == "DOUBLE")
    return F.when(rounded & written.rlike(r"^-?([0-9]+(\.[0-9]+)?|[0-9.]{16,}[eE][-+]?[0-9]+)$"), written).otherwise(leaf_text(value))


def leaf_json(value: Column) -> Column:
    """JSON text of an object or array (keys sorted), or a scalar's text."""
    return F.when(~F.is_variant_null(value), F.to_json(value))


def metadata_text(marked: Column, value: Column, kind: Column) -> Column:
    """The metadata as the text later rules match against.

    A JSON string loses all its leading and trailing double quotes and has single quotes
    turned into double quotes (legacy near-JSON). An object or array is rendered as
    compact JSON in document order, numbers as written; absent or null metadata stays NULL.
    ``marked`` is the document from :func:`mark_numbers`.
    """
    content = F.try_variant_get(value, "$", "string")
    stripped = F.regexp_replace(content, r'^"+|"+$', "")
    return (F.when(kind == "string", F.replace(stripped, F.lit("'"), F.lit('"')))
            .when(kind.isNotNull(), unmark_numbers(F.get_json_object(marked, "$.metadata"))))
