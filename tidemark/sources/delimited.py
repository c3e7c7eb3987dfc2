"""Comma-separated event lines: rendering rows as lines and parsing lines back.

Parsers split on every comma, trim U+0020 spaces from each field, read ids and
times as strict bigints, turn empty optional fields into null and ignore fields
after the last one they need. A line that does not parse is dropped
(``on_error="drop"``) or fails the job (``on_error="fail"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.fields import empty_to_null, field, split_fields, strict_long

LOGIN_COLUMNS = ["user_id", "ip", "event_type", "ts_s"]
AD_CLICK_COLUMNS = ["user_id", "ad_id", "province", "city", "ts_s"]
ORDER_COLUMNS = ["order_id", "event_type", "tx_id", "ts_s"]
RECEIPT_COLUMNS = ["tx_id", "pay_channel", "ts_s"]


def render_lines(df: DataFrame, columns: list[str], out_col: str = "value") -> DataFrame:
    """One text line per row: the columns joined by commas, a null as an empty field."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(",", *parts).alias(out_col))


def _finish(lines: DataFrame, cols: dict[str, Column], valid: Column, on_error: str) -> DataFrame:
    if on_error == "drop":
        return lines.where(valid).select(*[c.alias(n) for n, c in cols.items()])
    if on_error == "fail":
        checked = F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit("line does not parse")))
        return lines.where(checked).select(*[c.alias(n) for n, c in cols.items()])
    raise ValueError(f"unknown on_error {on_error!r}")


def parse_ad_click_lines(lines: DataFrame, col: str = "value", on_error: str = "drop") -> DataFrame:
    """``user_id, ad_id, province, city, ts_s`` from lines of at least five fields."""
    p = split_fields(F.col(col))
    cols = {
        "user_id": strict_long(field(p, 1)),
        "ad_id": strict_long(field(p, 2)),
        "province": empty_to_null(field(p, 3)),
        "city": empty_to_null(field(p, 4)),
        "ts_s": strict_long(field(p, 5)),
    }
    valid = (F.size(p) >= 5) & cols["user_id"].isNotNull() & cols["ad_id"].isNotNull() & cols["ts_s"].isNotNull()
    return _finish(lines, cols, F.coalesce(valid, F.lit(False)), on_error)


def parse_login_lines(lines: DataFrame, col: str = "value", on_error: str = "drop", exact: bool = False) -> DataFrame:
    """``user_id, ip, event_type, ts_s`` from lines of at least (or, if exact, exactly) four fields."""
    p = split_fields(F.col(col))
    cols = {
        "user_id": strict_long(field(p, 1)),
        "ip": empty_to_null(field(p, 2)),
        "event_type": field(p, 3),
        "ts_s": strict_long(field(p, 4)),
    }
    shape = (F.size(p) == 4) if exact else (F.size(p) >= 4)
    valid = shape & cols["user_id"].isNotNull() & cols["ts_s"].isNotNull()
    return _finish(lines, cols, F.coalesce(valid, F.lit(False)), on_error)


def parse_order_lines(lines: DataFrame, col: str = "value", on_error: str = "drop", exact: bool = False) -> DataFrame:
    """``order_id, event_type, tx_id, ts_s``; an empty transaction id becomes null."""
    p = split_fields(F.col(col))
    cols = {
        "order_id": strict_long(field(p, 1)),
        "event_type": field(p, 2),
        "tx_id": empty_to_null(field(p, 3)),
        "ts_s": strict_long(field(p, 4)),
    }
    shape = (F.size(p) == 4) if exact else (F.size(p) >= 4)
    valid = shape & cols["order_id"].isNotNull() & cols["ts_s"].isNotNull()
    if exact:
        cols["event_type"] = empty_to_null(cols["event_type"])
    return _finish(lines, cols, F.coalesce(valid, F.lit(False)), on_error)


def parse_receipt_lines(lines: DataFrame, col: str = "value", on_error: str = "drop") -> DataFrame:
    """``tx_id, pay_channel, ts_s`` from lines of at least three fields."""
    p = split_fields(F.col(col))
    cols = {
        "tx_id": field(p, 1),
        "pay_channel": empty_to_null(field(p, 2)),
        "ts_s": strict_long(field(p, 3)),
    }
    valid = (F.size(p) >= 3) & (cols["tx_id"] != "") & cols["ts_s"].isNotNull()
    return _finish(lines, cols, F.coalesce(valid, F.lit(False)), on_error)
