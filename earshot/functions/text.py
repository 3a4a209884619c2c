"""Text, time and score expressions.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ISO-8601 form used for every time held as text: UTC, whole seconds,
# a literal 'Z'.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Python's str.split() whitespace: Unicode White_Space plus the four
# information separators U+001C..U+001F.  Java's (?U)\s covers the first set.
_WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_NON_BLANK_CHAR = r"(?U)[^\s\x1c-\x1f]"
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case with full Unicode mapping, then collapse every whitespace run.

    Runs of Unicode whitespace and of the separators U+001C..U+001F become one
    space and the ends are trimmed, so case and spacing variants of a name map
    to one value.  Accents and punctuation are kept.  NULL stays NULL.
    """
    return F.trim(F.regexp_replace(F.lower(_col(c)), _WHITESPACE_RUN, " "))


def track_key(artist: Column | str, title: Column | str) -> Column:
    """The track identity: normalised artist, two pipes, normalised title.

    Missing parts count as empty text, so a row with no names gets ``'||'``.
    Pipes inside names are not escaped; a key must never be split apart.
    """
    return F.concat(
        F.coalesce(normalize_text(artist), F.lit("")),
        F.lit("||"),
        F.coalesce(normalize_text(title), F.lit("")),
    )


def blank_free(c: Column | str) -> Column:
    """True when the text still holds a character once whitespace is removed.

    Blank, whitespace-only and NULL values give false.
    """
    return F.coalesce(_col(c).rlike(_NON_BLANK_CHAR), F.lit(False))


def artist_group(c: Column | str) -> Column:
    """Artist chart grouping: strip outer U+0020 spaces, then lower-case.

    Weaker than :func:`normalize_text` on purpose: inner doubled spaces,
    no-break spaces and tabs are kept.
    """
    return F.lower(F.trim(_col(c)))


def empty_to_null(c: Column | str) -> Column:
    """An empty text field read as NULL, as the tab-separated readers do."""
    c = _col(c)
    return F.when(c != "", c)


def hour_of_day(c: Column | str) -> Column:
    """Characters 12 and 13 of an ISO time text as an int; NULL when absent."""
    return F.substring(_col(c), 12, 2).try_cast("int")


def parse_iso(c: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant.

    Any other shape (fractional seconds, offsets, a space for 'T', a date
    alone) or an impossible date gives NULL, never an error.  The 'Z' is read
    as the zero offset, so the result does not depend on the session zone.
    """
    c = _col(c)
    return F.when(
        c.rlike(_ISO_SHAPE),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def format_iso(c: Column | str) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.

    Built from epoch arithmetic rather than ``date_format`` so that the text
    is UTC whatever the session time zone is.  Sub-second parts are dropped;
    NULL stays NULL.
    """
    secs = F.unix_seconds(_col(c))
    day = F.date_from_unix_date(F.floor(secs / _SECONDS_PER_DAY).cast("int"))
    in_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    return F.when(secs.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02dZ",
        day.cast("string"),
        F.floor(in_day / 3600),
        F.floor(in_day / 60) % 60,
        in_day % 60,
    ))


def truncate_to_minute(c: Column | str) -> Column:
    """The instant cut to its whole minute, computed on epoch seconds."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))


def minute_label(iso_text: Column | str) -> Column:
    """The ``HH:mm`` slice (characters 12 to 16) of an ISO time text."""
    return F.substring(_col(iso_text), 12, 5)


def implicit_rating(plays: Column | str) -> Column:
    """Damped implicit rating ``ln(1 + plays)`` in double precision."""
    return F.log1p(_col(plays).cast("double"))


def round_score(score: Column | str) -> Column:
    """Round a score to four decimals, an exact half going to the even digit."""
    return F.bround(_col(score).cast("double"), 4)
