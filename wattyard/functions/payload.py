"""Functions for parsing and updating JSON payloads.

Each payload is parsed once into a variant column named ``body``, and the expressions here extract its
top-level keys. Variant is the only JSON reader in Spark that distinguishes a missing key from a null and a
quoted number from an unquoted one, and the station rules depend on both distinctions.

* A key is *numeric* if it holds a JSON number, a decimal string or a boolean, and the value is finite.
  Any other value is read as null.
* A *default* applies only to missing keys, never to null or invalid values.
* For duplicate keys, the last value is used. A payload that is not a valid JSON object has no keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY = "body"

_WHITESPACE = r"[ \t\r\n]*"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-0\.0(?![0-9])|[0-9][0-9.E-]*+|.'
#: Tokenizes JSON into single brackets and commas, string literals, and the remaining text between them.
_JSON_STRUCTURE = r'"(?:[^"\\]++|\\.)*+"|[^"{}\[\],]++|.'


def _allow_duplicate_keys(messages: DataFrame) -> None:
    """Configure the session to accept duplicate JSON keys, which Spark treats as malformed by default."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(messages: DataFrame) -> DataFrame:
    """Add the variant column ``body``, which is null unless ``payload`` is exactly one standard JSON value.

    Spark stops parsing after the first value and would accept ``{} junk``. To detect this, the payload is
    wrapped in an array with its hash as a sentinel: the hash is the second element only if the payload is a
    single, complete value. ``body`` holds the wrapper array, because extracting the value would copy it.
    """
    if BODY in messages.columns:
        return messages
    _allow_duplicate_keys(messages)
    parse_sql = "try_parse_json(concat('[', payload, ',', xxhash64(payload), ']'))"
    hash_check_sql = "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(payload)"
    # Exploding a one-element array stops the optimizer from inlining the parse into every filter on the
    # result, while still allowing predicate pushdown on the other columns.
    return (
        messages.withColumn("_sealed", F.expr(f"explode(array({parse_sql}))"))
        .withColumn(
            BODY, F.expr(f"explode(array(if({hash_check_sql}, _sealed, null)))")
        )
        .drop("_sealed")
    )


def extract(messages: DataFrame, **fields: Column) -> DataFrame:
    """Add payload ``fields`` as columns, evaluating each once regardless of how many filters reference it."""
    return (
        parse(messages)
        .withColumn(
            "_fields", F.struct(*(value.alias(name) for name, value in fields.items()))
        )
        .drop(*fields)
        .selectExpr("*", "inline(array(_fields))")
        .drop("_fields")
    )


def _variant_get_sql(key: str, as_type: str = "variant") -> str:
    if not key.isidentifier():
        raise ValueError(f"not a plain payload key: {key!r}")
    return f"try_variant_get({BODY}, '$[0].{key}', '{as_type}')"


def _string_value_sql(key: str) -> str:
    """Build SQL that returns the key's value if it is a JSON string, the only type that casts to binary."""
    return f"string({_variant_get_sql(key, 'binary')})"


def _number_value_sql(key: str) -> str:
    # The cast alone would also accept Java literals such as "1d" and "0x1p3".
    non_numeric_sql = f"{_string_value_sql(key)} rlike '[^ 0-9eE+.-]'"
    # Modulo infinity preserves finite values and maps the rest to NaN, without extracting the key again.
    finite_value_sql = f"nanvl({_variant_get_sql(key, 'double')} % double('inf'), null)"
    return f"if({non_numeric_sql}, null, {finite_value_sql})"


def _or_default(value_sql: str, key: str, default: object) -> Column:
    if default is None:
        return F.expr(value_sql)
    return F.coalesce(
        F.expr(value_sql),
        F.when(F.expr(f"{_variant_get_sql(key)} is null"), F.lit(default)),
    )


def is_valid_json() -> Column:
    """Check whether the payload is a single valid JSON value of any type."""
    return F.expr(f"{BODY} is not null")


def is_object() -> Column:
    """Check whether the payload is a JSON object, including an empty one."""
    return is_valid_json() & (
        F.col("payload").startswith("{")
        | F.col("payload").rlike(rf"\A{_WHITESPACE}\{{")
    )


def has_any_key() -> Column:
    """Check whether the payload is a non-empty JSON object."""
    return F.coalesce(F.size(entries()) > 0, F.lit(False))


def has_key(key: str) -> Column:
    """Check whether the key is present, regardless of its value."""
    return F.expr(f"{_variant_get_sql(key)} is not null")


def number(key: str, default: float | None = None) -> Column:
    """Return the key's value as a double."""
    return _or_default(_number_value_sql(key), key, default)


def first_number(*keys: str) -> Column:
    """Return the first numeric value among the given key aliases."""
    return F.expr(f"coalesce({', '.join(map(_number_value_sql, keys))})")


def whole_number(key: str, default: int | None = None) -> Column:
    """Return the key's value truncated toward zero as a bigint, or null on 64-bit overflow."""
    value_sql = _number_value_sql(key)
    truncated_sql = (
        f"if(abs({value_sql}) < pow(2, 63), try_cast({value_sql} as bigint), null)"
    )
    bigint_sql = f"if({value_sql} is null, null, coalesce({_variant_get_sql(key, 'bigint')}, {truncated_sql}))"
    return _or_default(bigint_sql, key, default)


def text(key: str, default: str | None = None) -> Column:
    """Return the key's value as text: strings unquoted, JSON null as null, and other values as compact JSON."""
    return _or_default(_variant_get_sql(key, "string"), key, default)


def is_flag_set(key: str) -> Column:
    """Check whether the key holds the number 1 or ``true``. Never null; the string ``"1"`` does not match."""
    return F.expr(
        f"{_variant_get_sql(key, 'double')} <=> 1 and {_string_value_sql(key)} is null"
    )


def entries() -> Column:
    """Return the payload's top-level entries as a map, or null if it is not an object."""
    return F.expr(f"try_variant_get({BODY}, '$[0]', 'map<string, variant>')")


def json_type(col_name: str) -> Column:
    """Return the JSON type of the variant column ``col_name``."""
    return F.expr(f"""case substring_index(schema_of_variant({col_name}), '<', 1)
            when 'VOID' then 'null' when 'BOOLEAN' then 'boolean' when 'STRING' then 'string'
            when 'ARRAY' then 'array' when 'OBJECT' then 'object' else 'number' end""")


def _append_members(members: Column) -> Column:
    """Append another JSON object's members to the payload. The result is valid JSON only for object payloads."""
    payload_prefix = F.regexp_extract("payload", rf"(?s)\A(.*)\}}{_WHITESPACE}\z", 1)
    is_empty = F.col("payload").rlike(
        rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"
    )
    return F.when(is_empty, members).otherwise(
        F.concat(payload_prefix, F.lit(","), F.substr(members, F.lit(2)))
    )


def _member_bounds(col_name: str) -> Column:
    """Return the positions of the braces and commas delimiting the top-level members of a JSON object column."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        position = state["position"] + F.length(token)
        is_delimiter = (state["depth"] + depth == 1) | ((depth == 1) & (token == ","))
        bounds = F.when(
            is_delimiter, F.concat(state["bounds"], F.array(position))
        ).otherwise(state["bounds"])
        return F.struct(
            depth.alias("depth"), position.alias("position"), bounds.alias("bounds")
        )

    initial_state = F.expr(
        "struct(0 as depth, 0 as position, cast(array() as array<int>) as bounds)"
    )
    return F.aggregate(
        F.regexp_extract_all(col_name, F.lit(_JSON_STRUCTURE), 0),
        initial_state,
        scan_token,
    )["bounds"]


def upsert_keys(
    messages: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Upsert the columns ``keys`` into the payloads matching ``condition``, which must be valid JSON objects.

    New values are appended to the JSON text and earlier occurrences of duplicate keys are removed. All other
    members are preserved verbatim, because reserializing would alter very large numbers and unusual escapes.
    """
    extended_payload = _append_members(
        F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    )
    has_duplicate_keys = F.expr("size(array_distinct(_keys)) < size(_keys)")
    member_sql = "substring(_extended, _bounds[i] + 1, _bounds[i + 1] - _bounds[i] - 1)"
    is_superseded_sql = "array_contains(slice(_keys, i + 2, size(_keys)), key)"
    last_members_sql = (
        f"transform(_keys, (key, i) -> if({is_superseded_sql}, null, {member_sql}))"
    )
    deduplicated = F.expr(
        f"nvl2(_bounds, concat('{{', array_join({last_members_sql}, ','), '}}'), _extended)"
    )
    return (
        messages.withColumn("_extended", F.when(condition, extended_payload))
        .withColumn("_keys", F.json_object_keys("_extended"))
        .withColumn("_bounds", F.when(has_duplicate_keys, _member_bounds("_extended")))
        .withColumn("payload", F.coalesce(deduplicated, "payload"))
        .drop("_extended", "_keys", "_bounds", BODY)
    )


def _normalize_number(token: Column) -> Column:
    """Convert a JSON token formatted as a Java double (``100.0``, ``1.5E10``) to plain decimal notation."""
    digits = F.regexp_replace(token, r"\.0E.*|\.|E.*", "")
    decimal_pos = F.substring_index(token, "E", -1).try_cast("int") + 1
    zero = F.lit("0")
    expanded = (
        F.when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(zero, -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, zero))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
    return (
        F.when(token == "-0.0", zero)
        .when(token.rlike(r"\A[0-9]+\.0\z"), F.substring_index(token, ".", 1))
        .when(token.rlike(r"\A[0-9].*E"), expanded)
        .otherwise(token)
    )


def with_canonical_content(messages: DataFrame, ignoring: Sequence[str]) -> DataFrame:
    """Replace ``payload`` with ``content``, a canonical string that matches exactly when payloads are equivalent.

    Objects are compared as JSON values, excluding the top-level keys in ``ignoring``: key order, whitespace
    and number formatting are normalized. Non-object payloads are passed through unchanged.
    """
    masked_payload = _append_members(F.lit(json.dumps(dict.fromkeys(ignoring, 0))))
    serialized_df = extract(
        messages.drop(BODY).withColumns(
            {"content": F.col("payload"), "payload": masked_payload}
        ),
        _sorted=F.expr(f"variant_get({BODY}, '$[0]', 'string')"),
    )
    # Serialization sorts the keys and normalizes numbers, except those written with an exponent.
    has_doubles = F.col("_sorted").rlike(r"\.(0[,\]}]|[0-9]+E)")
    normalized = F.array_join(
        F.transform(
            F.regexp_extract_all("_sorted", F.lit(_JSON_TOKEN), 0), _normalize_number
        ),
        "",
    )
    content = F.coalesce(F.when(has_doubles, normalized), "_sorted", "content")
    return serialized_df.withColumn("content", content).drop("payload", BODY, "_sorted")
