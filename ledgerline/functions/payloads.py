"""Request and response payloads: JSON objects of strings encoded as text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.json_checks import object_map, value_type
from ledgerline.functions.json_text import as_json_object

# Personal fields a payload may carry.
PAYLOAD_FIELDS = ["email", "password", "name", "phoneNumber", "address"]

MASK = "***"


def payload_struct(text: Column) -> Column:
    """The five personal fields of a payload object, from keys of exactly those names.

    A field is null when its value is not a JSON string, and all are null when
    the text is not one JSON object.
    """
    payload = as_json_object(text)

    def text_under(key: str) -> Column:
        value = F.try_variant_get(payload, f"$['{key}']", "variant")
        return F.when(value_type(value) == "STRING", F.try_variant_get(value, "$", "string"))

    return F.struct(*[text_under(n).alias(n) for n in PAYLOAD_FIELDS])


def masked_payload(text: Column) -> Column:
    """The payload with every non-null personal value replaced by '***', at any depth.

    Other keys and values are kept; text that is null or not one JSON object
    gives null. Payloads are flat as a rule; only those that hold objects or lists are
    masked in Python.
    """
    personal = F.array(*[F.lit(n) for n in PAYLOAD_FIELDS])
    values = object_map(text)
    deep = F.exists(F.map_values(values), lambda v: value_type(v).startswith("OBJECT") | value_type(v).startswith("ARRAY"))
    masked = F.transform_values(
        values,
        lambda k, v: F.when(F.array_contains(personal, k) & ~F.is_variant_null(v), F.parse_json(F.lit(f'"{MASK}"'))).otherwise(v),
    )
    return F.coalesce(_masked_at_any_depth(F.when(deep, text)), F.to_json(masked))


def _masked_at_any_depth(text: Column) -> Column:
    fields, mask = PAYLOAD_FIELDS, MASK

    def mask_all(texts: pd.Series) -> pd.Series:
        import json

        def masked(value):
            if isinstance(value, list):
                return [masked(v) for v in value]
            if isinstance(value, dict):
                return {k: mask if k in fields and v is not None else masked(v) for k, v in value.items()}
            return value

        return texts.map(lambda text: json.dumps(masked(json.loads(text)), ensure_ascii=False), na_action="ignore")

    return F.pandas_udf(mask_all, "string")(text)


def changed_keys(left: Column, right: Column) -> Column:
    """Sorted keys whose JSON values differ between two objects (absent on one side counts).

    Null unless both texts are one valid JSON object. Each text stands once in the
    expression, so it is parsed once, however many keys it has.
    """
    a, b = (as_json_object(text).cast("map<string,variant>") for text in (left, right))
    differs = F.map_zip_with(a, b, lambda _, x, y: ~F.to_json(x).eqNullSafe(F.to_json(y)))
    return F.array_sort(F.map_keys(F.map_filter(differs, lambda _, changed: changed)))
