"""Web-server access-log lines.

A line is ``ip - - dd/MM/yyyy:HH:mm:ss +0000 METHOD url [status bytes]``, split on
every single space (two spaces make an empty field). It is a request when it has
at least 7 fields, field 4 is a real date-time written exactly as
``dd/MM/yyyy:HH:mm:ss``, and fields 6 and 7 are non-empty. Times are read in ``zone``
(UTC unless given), whatever field 5 says; a time that a clock change skips is taken an
hour later, one that occurs twice as the earlier.
Rejected lines carry a reason: ``too_few_fields``, ``bad_time`` or ``empty_field``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_utc

# Request time as the server writes it, e.g. 03/03/2025:00:19:38.
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

LOG_COLUMNS = ["log_file", "ip", "ts", "method", "url"]


def _parts(line: Column, zone: str = "UTC") -> dict[str, Column]:
    parts = F.split(line, " ", -1)
    time_text = F.get(parts, 3)
    ts = F.when(time_text.rlike(LOG_TIME_SHAPE), parse_utc(time_text, LOG_TIME_PATTERN))
    if zone != "UTC":
        ts = F.to_utc_timestamp(ts, zone)
    method = F.get(parts, 5)
    url = F.get(parts, 6)
    reason = (
        F.when(F.size(parts) < 7, F.lit("too_few_fields"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when((method == "") | (url == ""), F.lit("empty_field"))
    )
    return {"ip": F.get(parts, 0), "ts": ts, "method": method, "url": url, "reason": reason}


def parse_access_log(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Valid request lines as ``log_file, ip, ts, method, url``; others are dropped."""
    p = _parts(F.col(line_col), zone)
    return lines.where(p["reason"].isNull()).select(
        "log_file", p["ip"].alias("ip"), p["ts"].alias("ts"), p["method"].alias("method"), p["url"].alias("url")
    )


def requests(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Only what the URL counts need: ``url, ts`` of every valid request line."""
    p = _parts(F.col(line_col), zone)
    return lines.where(p["reason"].isNull()).select(p["url"].alias("url"), p["ts"].alias("ts"))


def reject_access_log(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Rejected lines as ``log_file, line, reason``, repeated lines repeated."""
    p = _parts(F.col(line_col), zone)
    return lines.select("log_file", F.col(line_col).alias("line"), p["reason"].alias("reason")).where(
        F.col("reason").isNotNull()
    )


def classify_access_log(lines: DataFrame, line_col: str = "line", zone: str = "UTC") -> DataFrame:
    """Every line with its parsed fields and its reject reason (null when valid)."""
    p = _parts(F.col(line_col), zone)
    return lines.select(
        "log_file",
        F.col(line_col).alias("line"),
        p["ip"].alias("ip"),
        p["ts"].alias("ts"),
        p["method"].alias("method"),
        p["url"].alias("url"),
        p["reason"].alias("reason"),
    )
