"""Display labels for the gainers board.

Both labels round the exact binary value of a double half-to-even, the way
Python's ``format(x, '.2f')`` does, so ``1.125`` gives ``1.12`` and ``2.675``
gives ``2.67``.  ``format_number`` (Java ``DecimalFormat``, HALF_EVEN on the
exact value) does this; its thousands separators are removed.  A null input
gives a null label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(c: Column) -> Column:
    """Fixed two-decimal text without thousands separators."""
    return F.regexp_replace(F.format_number(c, 2), ",", "")


def pct_label(c: Column) -> Column:
    """``+2.67%`` / ``0.00%`` / ``-0.00%``: a plus sign only when strictly positive."""
    sign = F.when(c > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(sign, two_decimals(c), F.lit("%")))


def volume_label(c: Column) -> Column:
    """``1.50B`` from a billion, ``1.12M`` from a million, else the plain integer.

    There is no thousands tier, so 999,999 stays ``999999`` and 999,999,999
    becomes ``1000.00M``.
    """
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(c >= F.lit(1_000_000_000), F.concat(two_decimals(c / F.lit(1e9)), F.lit("B")))
             .when(c >= F.lit(1_000_000), F.concat(two_decimals(c / F.lit(1e6)), F.lit("M")))
             .otherwise(c.cast("string")))
