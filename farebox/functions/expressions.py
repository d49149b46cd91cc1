"""``Column -> Column`` building blocks.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 3)
NULL_MARKER = "<null>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Exact fixed-point money: a double rounded half-up to three decimals."""
    return _col(c).cast(MONEY)


def row_fingerprint(*cols: str | Column) -> Column:
    """Load fingerprint: MD5 of the values as text, NULL as empty text, no separator.

    Kept separator-free so ids match rows fingerprinted by earlier loads; use
    :func:`surrogate_key` for new keys, where ('1', '23') and ('12', '3') must differ.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat(*parts))


def surrogate_key(*cols: str | Column) -> Column:
    """Stable 32-hex id of a composite key: MD5 of '-'-joined values with a NULL marker."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed between two timestamps (00:00:59 -> 00:01:01 is 1)."""
    return F.timestamp_diff(
        "MINUTE", F.date_trunc("minute", _col(start)), F.date_trunc("minute", _col(end))
    )


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed seconds, negative when ``end`` precedes ``start``."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round a double half-up at ``scale`` decimals through exact decimal arithmetic."""
    return F.round(_col(c).cast(DecimalType(38, 10)), scale).cast("double")


def map_codes(
    c: str | Column, mapping: Mapping[object, object], fallback: str | Column | None = None
) -> Column:
    """Code to label through a literal map; unknown codes give ``fallback`` (NULL by default).

    Pass the column itself as ``fallback`` to keep unknown codes unchanged.
    """
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    looked_up = F.try_element_at(F.create_map(*pairs), _col(c))
    if fallback is None:
        return looked_up
    return F.coalesce(looked_up, _col(fallback) if isinstance(fallback, str) else fallback)


def concat_labels(cols: Iterable[str | Column], sep: str) -> Column:
    """Readable labels such as 'borough / zone'; a NULL part renders as empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def _base_label(number: str | None) -> str | None:
    digits = (number or "")[1:]
    if not digits.isascii() or not digits.isdigit():
        return None
    n = 0
    for start in range(0, len(digits), 4000):  # int() reads no more at once
        part = digits[start : start + 4000]
        n = n * 10 ** len(part) + int(part)
    return f"{'s' if n % 7 == 0 else 'a' if n % 3 == 0 else 'e'}/{n:03x}"


def base_code(c: str | Column) -> Column:
    """Short label of a dispatch base number such as 'B00021'.

    The characters after the first are read as a decimal number ``n``; the label is
    's/' when 7 divides ``n``, else 'a/' when 3 does, else 'e/', followed by ``n`` in
    lower-case hex padded to three digits.  Anything but digits gives NULL.  Numbers may
    have any length, which no SQL type holds, so apply it to distinct bases.
    """

    def labels(numbers: pd.Series) -> pd.Series:
        return pd.Series([_base_label(n) for n in numbers], dtype=object)

    return F.pandas_udf(labels, "string")(_col(c))
