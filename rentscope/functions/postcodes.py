"""Postcode rules for short-stay listings.

Dutch postcodes are four digits and two letters ('1052WL'). Hosts type them
in many shapes; each value is put in one repair class, first match wins:

* ``missing``  - NULL or the empty string; looked up from the coordinates.
* ``junk``     - a known placeholder; looked up from the coordinates.
* ``embedded`` - a postcode inside longer text ('1079 HH Amsterdam',
  'Nederland 1091 TS'); the postcode is cut out of the text.
* ``partial``  - four digits only; looked up from the coordinates.
* ``keep``     - anything else; kept as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values hosts type instead of a postcode.
JUNK_POSTCODES = ("b", "0", "342HUIS")

# Four digits, optional white space and two upper-case letters, not touching
# another ASCII letter, digit or underscore on either side.
EMBEDDED_POSTCODE = r"(?<![A-Za-z0-9_])([0-9]{4}\s*[A-Z]{2})(?![A-Za-z0-9_])"

# Exactly four digits (\z so that a trailing newline does not match).
FOUR_DIGITS = r"^[0-9]{4}\z"

# Characters removed when a postcode is normalised.
NOT_ALPHANUMERIC = r"[^0-9a-zA-Z]+"

MISSING, JUNK, EMBEDDED, PARTIAL, KEEP = "missing", "junk", "embedded", "partial", "keep"
CLASSES = (MISSING, JUNK, EMBEDDED, PARTIAL, KEEP)
NEEDS_LOOKUP = (MISSING, JUNK, PARTIAL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def embedded_postcode(c: Column | str) -> Column:
    """The first embedded postcode in the text, '' when there is none."""
    return F.regexp_extract(_col(c), EMBEDDED_POSTCODE, 1)


def postcode_class(c: Column | str, junk: Sequence[str] = JUNK_POSTCODES) -> Column:
    """The repair class of a postcode text (see the module docstring)."""
    c = _col(c)
    found = embedded_postcode(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(MISSING))
        .when(c.isin(list(junk)), F.lit(JUNK))
        .when((found != "") & (found != c), F.lit(EMBEDDED))
        .when(c.rlike(FOUR_DIGITS), F.lit(PARTIAL))
        .otherwise(F.lit(KEEP))
    )


def needs_lookup(cls: Column | str) -> Column:
    """True for classes whose postcode comes from the coordinates."""
    return _col(cls).isin(list(NEEDS_LOOKUP))


def normalize_postcode(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or digit; case kept."""
    return F.regexp_replace(_col(c), NOT_ALPHANUMERIC, "")


def canonical_postcode(c: Column | str) -> Column:
    """Normalised and upper-cased, so '1052 wl' and '1052WL' compare equal."""
    return F.upper(normalize_postcode(c))


def repaired_postcode(raw: Column | str, cls: Column | str, looked_up: Column | str) -> Column:
    """Pick the repaired postcode for a row, then normalise it.

    ``looked_up`` is the postcode found for the row's coordinates; it is used
    for the classes that need a lookup, even when it is NULL.
    """
    raw, cls, looked_up = _col(raw), _col(cls), _col(looked_up)
    chosen = (
        F.when(needs_lookup(cls), looked_up)
        .when(cls == EMBEDDED, embedded_postcode(raw))
        .otherwise(raw)
    )
    return normalize_postcode(chosen)


def postcode_area(c: Column | str) -> Column:
    """The four-digit area of a postcode, NULL when its first four characters
    are not all digits."""
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(FOUR_DIGITS), head)
