"""Money text as the report shows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollars(amount: Column) -> Column:
    """'$' and the amount rounded to cents from its exact binary value, no separators.

    ``format_number`` rounds the exact binary value half-even, so 2.675 (stored
    as 2.67499...) gives $2.67, like Python's ``f"{x:.2f}"``.
    """
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(amount, 2), ",", ""))
