"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. ``decode_payload`` and ``decode_topic_value`` take and return a
DataFrame, because they parse the JSON in a projection of its own.
"""

from orderpulse.functions.columns import nan_to_null, non_empty, null_if_blank
from orderpulse.functions.json_codec import (
    decode_payload,
    decode_topic_value,
    parse_payload,
    parse_topic_value,
    typed_payload,
    typed_topic_value,
    encode_event_json,
    is_json_object,
)
from orderpulse.functions.money import exact_sum, ratio, round_money
from orderpulse.functions.scores import resolve_score, truncated_score
from orderpulse.functions.times import parse_time_text, time_text

__all__ = [
    "non_empty",
    "null_if_blank",
    "nan_to_null",
    "decode_payload",
    "decode_topic_value",
    "parse_payload",
    "parse_topic_value",
    "typed_payload",
    "typed_topic_value",
    "encode_event_json",
    "is_json_object",
    "exact_sum",
    "round_money",
    "ratio",
    "truncated_score",
    "parse_time_text",
    "time_text",
]
