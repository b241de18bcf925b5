"""Schema drift profiling: which fields and types producers send, and when they were seen."""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.sql import aggregate
from reeltally.sources.folders import store

_JSON_TYPES = {
    "NoneType": "null",
    "bool": "boolean",
    "float": "number",
    "str": "string",
    "list": "list",
    "dict": "object",
}
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Return the record count, share and first and last seen times per JSON path and type.

    Paths can have any depth and look like ``$.client.app`` or ``$.tags[]``. Every value that is a
    single strict JSON object is counted, even if its fields fail to convert. Records are
    pre-aggregated by shape, which has low cardinality, so very little data is shuffled.
    """

    @F.arrow_udf("string")
    def infer_shape(values: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=float, parse_constant=_reject_json_constant
        )
        return pa.array(
            [_extract_path_types(value, decoder) for value in values.to_pylist()],
            pa.string(),
        )

    agg_exprs = ("sum(records) AS records", "min(first) AS first", "max(last) AS last")
    record_stats = records.selectExpr(
        "*", "1 AS records", "appended_at AS first", "appended_at AS last"
    )
    shape_stats = aggregate(
        record_stats.withColumn("shape", infer_shape("record_value")),
        ["shape"],
        *agg_exprs,
    )
    object_shapes = store(shape_stats).filter("shape IS NOT NULL")
    total = object_shapes.selectExpr("coalesce(sum(records), 1)").first()[0]
    fields_df = object_shapes.selectExpr(
        "*", "explode(from_json(shape, 'ARRAY<ARRAY<STRING>>')) AS pair"
    )
    return aggregate(
        fields_df, ["pair[0] AS member_path", "pair[1] AS json_type"], *agg_exprs
    ).selectExpr(
        "member_path",
        "json_type",
        "records AS record_count",
        f"records / {total} AS record_share",
        "first AS first_seen_at",
        "last AS last_seen_at",
    )


def _extract_path_types(value: bytes | None, decoder: json.JSONDecoder) -> str | None:
    """Return the distinct (path, type) pairs as a sorted JSON list, or None for a non-object."""
    try:
        root = decoder.decode((value or b"").decode(errors="replace"))
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, dict):
        return None
    path_types, stack = set(), [("$", root)]
    while stack:
        path, node = stack.pop()
        path_types.add(
            (_LONE_SURROGATE.sub("�", path), _JSON_TYPES[type(node).__name__])
        )
        if isinstance(node, dict):
            stack += [(f"{path}.{name}", child) for name, child in node.items()]
        elif isinstance(node, list):
            stack += [(f"{path}[]", element) for element in node]
    return json.dumps(sorted(path_types - {("$", "object")}))


def _reject_json_constant(word: str):
    raise ValueError(f"{word} is not JSON")
