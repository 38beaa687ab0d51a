"""Column expressions shared by the operators."""

from wordtally.functions.text import (
    BATCH_SECONDS,
    TOKEN_SEPARATOR,
    batch_start,
    code_points,
    decode_utf8,
    floor_time,
    hour_start,
    initial,
    split_tokens,
    utf8_ok,
)

__all__ = [
    "BATCH_SECONDS",
    "TOKEN_SEPARATOR",
    "batch_start",
    "code_points",
    "decode_utf8",
    "floor_time",
    "hour_start",
    "initial",
    "split_tokens",
    "utf8_ok",
]
