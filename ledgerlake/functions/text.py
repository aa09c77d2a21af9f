"""Text expressions for labels, qualified names and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.dates import day_text
from ledgerlake.functions.numbers import round_half_even_exact


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_label(day: Column | str) -> Column:
    """``As of yyyy-MM-dd`` for a run day."""
    return F.concat(F.lit("As of "), day_text(day))


def as_of_subtitle(day: Column | str) -> Column:
    """``As of yyyy-MM-dd UTC time``, the bar chart's subtitle."""
    return F.concat(as_of_label(day), F.lit(" UTC time"))


def qualified_name(namespace: str, table: Column | str) -> Column:
    """``namespace.table`` as text."""
    table = F.lit(table) if isinstance(table, str) else table
    return F.concat(F.lit(namespace + "."), table)


def money_text(amount: Column | str) -> Column:
    """Dollars with thousands separators and two decimals: ``$1,234.50``, ``$-5.00``.

    The amount is first rounded from its exact binary value with ties to even,
    then printed; a negative amount keeps its sign after the dollar sign.
    """
    amount = _col(amount)
    rounded = round_half_even_exact(amount, 2)
    # The sign is the amount's own, so -0.001 and -0.0 print as $-0.00.
    negative = (amount < 0) | ((amount == 0) & amount.cast("string").startswith("-"))
    return F.when(amount.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("$"), F.when(negative, F.lit("-")).otherwise(F.lit("")), F.format_number(F.abs(rounded), 2))
    )
