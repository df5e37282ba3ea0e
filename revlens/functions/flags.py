"""Cleaning of delivered flag and code columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of yes and no seen in delivered Y/N flags.
YES_VALUES = ("Y", "YES")
NO_VALUES = ("N", "NO")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_no(flag) -> Column:
    """'Y' or 'N' for any case or spacing of Y/Yes and N/No; null for anything else."""
    f = F.upper(F.trim(_col(flag)))
    return F.when(f.isin(*YES_VALUES), F.lit("Y")).when(f.isin(*NO_VALUES), F.lit("N"))


def code(value) -> Column:
    """Upper-case code without surrounding spaces; empty text is null."""
    v = F.upper(F.trim(_col(value)))
    return F.when(v != "", v)
