"""Parsing of the date texts that feeds deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import collapse_whitespace


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_offset_timestamp(text) -> Column:
    """ISO-8601 with an offset (``2026-04-09T15:30:00+05:00`` or ``...Z``)."""
    t = F.trim(_col(text))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def rfc822_timestamp(text) -> Column:
    """RFC-822 (``Wed, 08 Apr 2026 20:54:23 +0000``).

    The weekday is dropped first: a weekday field in a parse pattern is not
    accepted by the parser, and it adds nothing to the instant.
    """
    t = F.regexp_replace(F.trim(_col(text)), r"^[A-Za-z]{3},\s*", "")
    t = F.regexp_replace(t, r"\s(GMT|UTC?|Z)$", " +0000")
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("d MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(t, F.lit("d MMM yyyy HH:mm:ss XXX")),
        F.try_to_timestamp(t, F.lit("d MMM yyyy HH:mm Z")),
    )


def plain_date_timestamp(text) -> Column:
    """``yyyy-MM-dd`` alone, as midnight UTC."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(F.concat(t, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def parse_pub_date(text, fallback) -> Column:
    """First form that parses: ISO with offset, RFC-822, plain date; else ``fallback``."""
    return F.coalesce(iso_offset_timestamp(text), rfc822_timestamp(text), plain_date_timestamp(text), _col(fallback))


def parse_day(text) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; null when they do not parse."""
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def to_local_iso(ts, offset: str = "+05:00") -> Column:
    """An instant written as local time at a fixed offset, ``yyyy-MM-ddTHH:mm:ss+05:00``."""
    local = F.from_utc_timestamp(_col(ts), offset)
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset))


def dotted_local_timestamp(text, offset: str = "+05:00") -> Column:
    """``09.04.2026 · 15:37`` (whitespace collapsed) at ``offset`` rewritten as
    ``2026-04-09T15:37:00+05:00``; the collapsed text itself when it does not parse."""
    t = collapse_whitespace(text)
    parsed = F.try_to_timestamp(t, F.lit("dd.MM.yyyy · HH:mm"))
    return F.when(parsed.isNotNull(), F.concat(F.date_format(parsed, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset))).otherwise(t)


# Russian month names in the genitive, as dates are written ("6 апреля 2026"), January first.
RU_MONTHS = ["января", "февраля", "марта", "апреля", "мая", "июня", "июля", "августа", "сентября", "октября", "ноября", "декабря"]


def local_timestamp(text, style: str, run_date=None, offset: str = "+05:00") -> Column:
    """A listing's local date text rewritten as ``yyyy-MM-ddTHH:mm:ss+05:00``.

    Styles: ``dotted`` (``09.04.2026 · 15:37``), ``short`` (``09.04.26 15:03``,
    two-digit years in the 2000s), ``english`` (``April 9, 2026``) and
    ``russian`` (``от 6 апреля 2026``).  The first three give the collapsed
    text back when it does not parse; ``russian`` gives ``run_date`` instead,
    and an unknown month name counts as January.
    """
    t = collapse_whitespace(text)
    if style == "dotted":
        return dotted_local_timestamp(text, offset)
    if style in ("short", "english"):
        pattern = "dd.MM.yy HH:mm" if style == "short" else "MMMM d, yyyy"
        parsed = F.try_to_timestamp(t, F.lit(pattern))
        return F.when(parsed.isNotNull(), F.concat(F.date_format(parsed, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset))).otherwise(t)
    if style == "russian":
        m = F.regexp_extract(F.lower(t), r"(?U)(\d{1,2})\s+(\w+)\s+(\d{4})", 0)
        day = F.regexp_extract(F.lower(t), r"(?U)(\d{1,2})\s+(\w+)\s+(\d{4})", 1)
        name = F.regexp_extract(F.lower(t), r"(?U)(\d{1,2})\s+(\w+)\s+(\d{4})", 2)
        year = F.regexp_extract(F.lower(t), r"(?U)(\d{1,2})\s+(\w+)\s+(\d{4})", 3)
        month = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in RU_MONTHS]), name).cast("int"), F.lit(0))
        month = F.when(month == 0, F.lit(1)).otherwise(month)
        d = F.try_make_timestamp(year.try_cast("int"), month, day.try_cast("int"), F.lit(0), F.lit(0), F.lit(0))
        fallback = F.concat(F.date_format(run_date if run_date is not None else F.current_date(), "yyyy-MM-dd"), F.lit("T00:00:00"), F.lit(offset))
        return F.when((m != "") & d.isNotNull(), F.concat(F.date_format(d, "yyyy-MM-dd'T'HH:mm:ss"), F.lit(offset))).otherwise(fallback)
    raise ValueError(f"unknown date style {style!r}")
