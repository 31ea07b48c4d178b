"""Labels derived from capture file names: ``<app>_<action>_<anything>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def app_from_name(name: Column | str) -> Column:
    """The app a capture belongs to: the first '_' token of the file name.

    A name without '_' gives the name minus its last extension. Case, accents and '+' are kept.
    """
    n = _col(name)
    return F.when(F.instr(n, "_") > 0, F.split_part(n, F.lit("_"), F.lit(1))).otherwise(
        F.regexp_replace(n, r"\.[^.]*$", "")
    )


def action_from_name(name: Column | str) -> Column:
    """The user action captured: the second '_' token ('chat_1.csv' gives '1.csv'), else null."""
    n = _col(name)
    return F.when(F.instr(n, "_") > 0, F.split_part(n, F.lit("_"), F.lit(2)))
