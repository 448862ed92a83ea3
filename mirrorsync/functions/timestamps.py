"""Wiki timestamp parameters."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = re.compile(r"[0-9]{8,14}")


def wiki_cutoff(
    since: str | None = None,
    recent_days: float | None = None,
    now: datetime | None = None,
) -> datetime:
    """Cut-off time for a change scan, in UTC.

    ``since`` is a partial wiki timestamp (yyyymmddhhmmss) of 8 to 14 digits,
    right-padded with zeros; anything else, or a value that is not a real time,
    is rejected.  A look-back of ``recent_days`` before ``now`` wins over
    ``since`` when both are given.  ``now`` is required with a look-back so
    that runs are repeatable.
    """
    if recent_days is not None:
        if now is None:
            raise ValueError("a look-back needs an explicit 'now'")
        if now.tzinfo is None:
            now = now.replace(tzinfo=timezone.utc)
        return (now - timedelta(days=recent_days)).astimezone(timezone.utc)
    if since is None:
        raise ValueError("give either 'since' or 'recent_days'")
    if not _DIGITS.fullmatch(since):
        raise ValueError(f"not a wiki timestamp of 8 to 14 digits: {since!r}")
    padded = since.ljust(14, "0")
    try:
        parsed = datetime.strptime(padded, "%Y%m%d%H%M%S")
    except ValueError as exc:
        raise ValueError(f"not a valid time: {since!r}") from exc
    return parsed.replace(tzinfo=timezone.utc)


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(ts) / 86_400_000_000)
    return F.date_from_unix_date(days.cast("int"))
