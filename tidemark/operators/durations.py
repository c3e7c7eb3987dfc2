"""Duration arguments: ``"1 hour"``, ``"5 seconds"``, ``"500 milliseconds"`` or a number of seconds."""

from __future__ import annotations

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def to_micros(duration) -> int:
    """Microseconds of a duration given as text (``"10 minutes"``) or seconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    text = str(duration).strip().lower()
    total = 0
    tokens = text.split()
    if len(tokens) % 2:
        raise ValueError(f"cannot read duration {duration!r}")
    for amount, unit in zip(tokens[0::2], tokens[1::2]):
        unit = unit.rstrip("s") if unit not in ("s", "ms") else unit
        unit = {"s": "second", "sec": "second", "ms": "millisecond", "min": "minute", "h": "hour"}.get(unit, unit)
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit in duration {duration!r}")
        total += int(round(float(amount) * _UNIT_MICROS[unit]))
    return total


def to_seconds(duration) -> int:
    """Whole seconds of a duration; it must be a whole number of seconds."""
    micros = to_micros(duration)
    if micros % 1_000_000:
        raise ValueError(f"{duration!r} is not a whole number of seconds")
    return micros // 1_000_000
