"""Column expressions shared by the operators; all run JVM-side."""

from grainline.functions.parsing import count_to_long, slash_date
from grainline.functions.rates import half_up_ratio
from grainline.functions.records import (
    decode_json,
    encode_json,
    non_null_map,
    rows_as_json,
    to_metric_points,
    typed_field,
)
from grainline.functions.text import space_token_array, word_array

__all__ = [
    "count_to_long",
    "decode_json",
    "encode_json",
    "half_up_ratio",
    "non_null_map",
    "rows_as_json",
    "slash_date",
    "space_token_array",
    "to_metric_points",
    "typed_field",
    "word_array",
]
