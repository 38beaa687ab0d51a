"""Column expressions for the text rules shared by all jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors.

Word rules:

* Tokens are separated by U+0020 only. Tabs, newlines, CR, no-break and other spaces
  stay inside a token and count toward its length.
* Message tokens keep empty pieces (leading, trailing and doubled spaces give empty
  tokens; an empty value is one empty token; a NULL value gives none) and keep case.
* Line words drop empty pieces and are lower-cased with Unicode full case mapping
  (``İ`` becomes ``i`` + U+0307, a final capital sigma becomes ``ς``).
* Lengths and initials are taken in Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEPARATOR = " "
BATCH_SECONDS = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_ok(binary: Column | str) -> Column:
    """True when a binary value is NULL or well-formed UTF-8.

    Overlong forms, surrogates and cut sequences are not well-formed.
    """
    return F.coalesce(F.is_valid_utf8(_col(binary).cast("string")), F.lit(True))


def decode_utf8(binary: Column | str) -> Column:
    """Bytes to text without any change; apply to values that passed :func:`utf8_ok`."""
    return _col(binary).cast("string")


def split_tokens(text: Column | str) -> Column:
    """Array of the pieces between U+0020 characters, empty pieces included."""
    return F.split(_col(text), TOKEN_SEPARATOR, -1)


def initial(token: Column | str) -> Column:
    """Lower-cased first code point of a token; ``''`` for the empty token."""
    return F.lower(F.substring(_col(token), 1, 1))


def code_points(token: Column | str) -> Column:
    """Length of a token in Unicode code points."""
    return F.length(_col(token))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since 1970-01-01 UTC.

    Works on epoch microseconds, so the session time zone does not matter.
    """
    step = seconds * 1_000_000
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def batch_start(ts: Column | str, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the 5-second batch a receive time belongs to."""
    return floor_time(ts, seconds)


def hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the hour, in UTC."""
    return floor_time(ts, 3600)
