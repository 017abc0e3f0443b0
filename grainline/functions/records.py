"""JSON messages to typed columns and back, and records to metric points.

Decoding parses each message once into a VARIANT and reads every field with an
explicit JSON-type check, so a field of the wrong JSON type (a quoted number,
a float where an integer is expected) becomes NULL on its own without marking
the message corrupt, while text that is not one JSON object is kept verbatim
in a corrupt-record column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
#: Last entry of the list that a message is parsed in.
END = "end of message"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parsed(value: Column | str) -> Column:
    """The message as first entry of a VARIANT list, NULL when it is not valid JSON.

    The JSON parser ignores text after the first value. In a list that closes with a
    known entry, such text breaks the list or displaces that entry.
    """
    return F.try_parse_json(F.concat(F.lit("["), _col(value), F.lit(f',"{END}"]')))


def is_object(value: Column | str, variant: Column) -> Column:
    """The text is one JSON object and nothing else; ``variant`` comes from :func:`parsed`.

    Looking at the first character is much cheaper than asking the parsed
    value for its full schema, which walks every nested field. An object that
    repeats a key is ambiguous and does not count.
    """
    text = F.ltrim(_col(value), F.lit(" \t\n\r"))
    alone = (F.try_variant_get(variant, "$[1]", "string") == END) & F.try_variant_get(
        variant, "$[2]", "variant"
    ).isNull()
    return F.coalesce(text.startswith("{") & alone, F.lit(False))


def corrupt_text(value: Column | str, variant: Column) -> Column:
    """The raw value when it is not NULL and not one JSON object, else NULL."""
    v = _col(value)
    return F.when(v.isNotNull() & ~is_object(v, variant), v)


def typed_field(variant: Column, path: str, kind: str) -> Column:
    """Field at ``path`` if its JSON type fits ``kind``, else NULL.

    ``kind`` is one of int, bigint, double, string, map<string,string>,
    map<string,double>. In a map of doubles each entry is checked on its own:
    a quoted or null entry keeps its key with a NULL value.
    """
    item = F.try_variant_get(variant, path, "variant")
    json_type = F.schema_of_variant(item)
    if kind in ("int", "bigint"):
        return F.when(json_type.isin(*INTEGER_TYPES), F.try_variant_get(item, "$", kind))
    if kind == "double":
        return F.when(json_type.rlike(NUMBER_PATTERN), F.try_variant_get(item, "$", "double"))
    if kind == "string":
        return F.when(json_type == "STRING", F.try_variant_get(item, "$", "string"))
    if kind == "map<string,string>":
        return F.when(
            json_type.startswith("OBJECT"), F.try_variant_get(item, "$", "map<string,string>")
        )
    if kind == "map<string,double>":
        entries = F.try_variant_get(item, "$", "map<string,variant>")
        return F.when(
            json_type.startswith("OBJECT"),
            F.transform_values(
                entries,
                lambda _k, x: F.when(
                    F.schema_of_variant(x).rlike(NUMBER_PATTERN),
                    F.try_variant_get(x, "$", "double"),
                ),
            ),
        )
    raise ValueError(f"unsupported field kind {kind!r}")


def decode_json(
    df: DataFrame,
    value: str,
    fields: Mapping[str, str],
    corrupt: str = "corrupt",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode JSON object messages in column ``value`` into typed columns.

    ``fields`` maps output column to kind (see :func:`typed_field`); the JSON
    key is the column name. Columns in ``keep`` are carried through first.
    A corrupt message has all fields NULL and its text in ``corrupt``; a NULL
    message has all fields NULL and a NULL ``corrupt``.
    """
    # The parse runs inside a one-row generator: filters on decoded fields
    # cannot be pushed below a Generate, so each message is parsed exactly
    # once however the decoded columns are filtered afterwards.
    staged = df.select(
        *keep,
        F.inline(
            F.array(F.struct(F.col(value).alias("__value"), parsed(value).alias("__variant")))
        ),
    )
    obj = is_object(F.col("__value"), F.col("__variant"))
    decoded = [
        F.when(obj, typed_field(F.col("__variant"), f"$[0].{name}", kind)).alias(name)
        for name, kind in fields.items()
    ]
    return staged.select(
        *keep, *decoded, corrupt_text(F.col("__value"), F.col("__variant")).alias(corrupt)
    )


def encode_json(*cols: str) -> Column:
    """Record to a JSON object; NULL fields are left out, Unicode is kept."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def rows_as_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Row to a JSON object of column name to the value as text.

    Integers print in plain decimal, doubles in their shortest round-trip
    form with a decimal point, booleans as true/false; NULL columns are
    omitted.
    """
    names = columns if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(n).cast("string").alias(n) for n in names]))


def non_null_map(entries: Mapping[str, Column]) -> Column:
    """A map of the given keys to values, leaving out entries whose value is NULL."""
    flat: list[Column] = []
    for key, value in entries.items():
        flat.extend([F.lit(key), value])
    return F.map_filter(F.create_map(*flat), lambda _k, v: v.isNotNull())


def to_metric_points(
    df: DataFrame,
    id_col: str,
    name: str,
    timestamp: Column,
    tags: Mapping[str, Column],
    fields: Mapping[str, Column],
) -> DataFrame:
    """Pack rows into metric points: id, name, timestamp, tag map, field map."""
    return df.select(
        F.col(id_col),
        F.lit(name).alias("name"),
        timestamp.cast("bigint").alias("timestamp"),
        non_null_map({k: v.cast("string") for k, v in tags.items()}).alias("tags"),
        non_null_map({k: v.cast("double") for k, v in fields.items()}).alias("fields"),
    )
