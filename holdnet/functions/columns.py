"""Column expressions shared by every operator.

All arithmetic on shares is exact decimal arithmetic: a stake is
``decimal(18,12)`` and any sum of stakes is ``decimal(28,12)``. Control
needs strictly more than one half, so the threshold is a decimal literal and
never a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHARE = DecimalType(18, 12)
TOTAL = DecimalType(28, 12)

# Register kinds by their first letter: N local stake, V outgoing stake
# (owner local, owned at another site), I incoming copy of a V row.
LOCAL, OUTGOING, INCOMING = "N", "V", "I"
KINDS = (LOCAL, OUTGOING, INCOMING)
SHARE_KINDS = (LOCAL, OUTGOING)

# Reduction roles, in the order they are tested.
PROTECTED, REMOVABLE, ABSORBABLE, KEPT = "protected", "removable", "absorbable", "kept"


def half() -> Column:
    """The control threshold 0.5 as an exact decimal."""
    return F.lit(Decimal("0.5")).cast(SHARE)


def zero_total() -> Column:
    return F.lit(Decimal(0)).cast(TOTAL)


def kind_letter(kind: str | Column = "kind") -> Column:
    """First character of a kind; ``Virtual`` counts as ``V``. Case-sensitive."""
    col = F.col(kind) if isinstance(kind, str) else kind
    return F.substring(col, 1, 1)


def carries_share(kind: str | Column = "kind", share: str | Column = "share") -> Column:
    """True for register rows that count as a stake: N or V kind and a known share."""
    s = F.col(share) if isinstance(share, str) else share
    return kind_letter(kind).isin(*SHARE_KINDS) & s.isNotNull()


def checked_kind(kind: str | Column = "kind", context: Column | None = None) -> Column:
    """The kind letter, failing the job with a message naming the row on any other letter."""
    letter = kind_letter(kind)
    raw = F.col(kind) if isinstance(kind, str) else kind
    msg = F.concat(F.lit("unknown stake kind '"), F.coalesce(raw, F.lit("<null>")), F.lit("'"))
    if context is not None:
        msg = F.concat(msg, F.lit(" in row "), context)
    return F.when(letter.isin(*KINDS), letter).otherwise(F.raise_error(msg))


def plain_decimal(col: str | Column) -> Column:
    """Render a decimal in plain notation without trailing zeros: 0.6, 1, 0.333333333333."""
    c = F.col(col) if isinstance(col, str) else col
    # Whole numbers have no exponent in any mode, so the point is set by hand.
    digits = F.lpad((F.abs(c) * F.lit(10**12)).cast(DecimalType(38, 0)).cast("string"), 40, "0")
    whole = F.regexp_replace(F.substring(digits, 1, 28), "^0+(?=.)", "")
    text = F.concat(F.when(c < 0, "-").otherwise(""), whole, F.lit("."), F.substring(digits, 29, 12))
    trimmed = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(trimmed, r"\.$", "")


def clean_name(col: str | Column) -> Column:
    """Trim a name and collapse runs of white space to one space, keeping case and letters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"\s+", " "))
