"""Decoding of metric messages.

A message value is UTF-8 JSON text.  One ``from_json`` parses it into
variant-typed fields, which keeps three things apart that plain string or
double parsing merges: an absent key (SQL null), an explicit JSON null (a
variant holding null), and the JSON type of the value (number, bare NaN,
quoted text).  Text that is not exactly one JSON object gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.config import FAMILY_METRICS, METRICS, TOPICS
from fleetwatch.functions.numbers import DECIMAL_TEXT

SEAL = "_end_of_message"
PAYLOAD_KEYS = ("ts", "server_id", *METRICS)
NUMERIC_KINDS = ("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_payload(value: Column | str, keys: Sequence[str] = PAYLOAD_KEYS) -> Column:
    """Struct of variant fields named by ``keys``; null unless the text is one JSON object.

    The text is read as the first of two list elements.  The second one seals
    the list with the text's own hash, so text that goes on after the object,
    or closes the list itself, cannot pass.
    """
    v = F.col(value) if isinstance(value, str) else value
    schema = "array<struct<" + ", ".join(f"{k}: variant" for k in keys) + f", {SEAL}: string>>"
    seal = F.xxhash64(v).cast("string")
    listed = F.from_json(F.concat(F.lit("["), v, F.lit(f',{{"{SEAL}":"'), seal, F.lit('"}]')), schema, {"allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(listed), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1))[SEAL] == seal), F.get(found, F.lit(0)))), F.lit(0))


def is_object(payload: Column) -> Column:
    """True when the parsed text was one JSON object."""
    return payload.isNotNull()


def has_key(payload: Column, key: str) -> Column:
    """True when the object carries ``key``, even with a JSON null value."""
    return payload[key].isNotNull()


def json_string(payload: Column, key: str, path: str = "$") -> Column:
    """The key's value, or what ``path`` leads to inside it, when it is a JSON string, else null."""
    v = payload[key] if path == "$" else F.variant_get(payload[key], path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_metric(payload: Column, key: str) -> Column:
    """A metric value as double.

    A JSON number gives its value, a bare NaN gives NaN, a quoted decimal
    number gives that number; JSON null, other text, booleans, objects and
    arrays give null.
    """
    v = payload[key]
    kind = F.schema_of_variant(v)
    text = F.variant_get(v, "$", "string")
    return (
        F.when(kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.variant_get(v, "$", "double"))
        .when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")))
    )


def decode_status(topic: Column | str, value: Column | str, payload: Column) -> Column:
    """First thing wrong with a message, or ``'ok'``.

    In order: ``unknown_topic``, ``tombstone`` (null value), ``not_json``
    (not one JSON object), ``missing:<key>`` for the first absent key among
    ``ts``, ``server_id`` and the family's metric keys.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    v = F.col(value) if isinstance(value, str) else value
    status = F.when(~t.isin(*TOPICS) | t.isNull(), F.lit("unknown_topic")).when(v.isNull(), F.lit("tombstone"))
    status = status.when(~is_object(payload), F.lit("not_json"))
    for key in ("ts", "server_id"):
        status = status.when(~has_key(payload, key), F.lit(f"missing:{key}"))
    for tp, keys in FAMILY_METRICS.items():
        for key in keys:
            status = status.when((t == tp) & ~has_key(payload, key), F.lit(f"missing:{key}"))
    return status.otherwise(F.lit("ok"))


def family_metric(topic: Column, payload: Column, key: str, default_absent: float | None = None) -> Column:
    """Metric ``key`` for messages of its own family, null for other families.

    With ``default_absent`` set, an absent key gives that value while an
    explicit JSON null stays null.
    """
    owners = [tp for tp, keys in FAMILY_METRICS.items() if key in keys]
    value = json_metric(payload, key)
    if default_absent is not None:
        value = F.when(~has_key(payload, key), F.lit(float(default_absent))).otherwise(value)
    return F.when(topic.isin(*owners), value).cast("double")
