"""Column-level helpers: line splitting, strict number parsing, lenient JSON fields."""

from rillflow.functions.text import lenient_int32, split_fields, strict_int
from rillflow.functions.jsonfields import json_int32_field, json_object, json_string_field
from rillflow.functions.timefmt import epoch_millis, hour_partition_columns, millis_to_timestamp

__all__ = [
    "epoch_millis",
    "hour_partition_columns",
    "json_int32_field",
    "json_object",
    "json_string_field",
    "lenient_int32",
    "millis_to_timestamp",
    "split_fields",
    "strict_int",
]
