"""Helpers for half-year periods (the ``ano`` and ``semestre`` columns) and year suffixes in table names."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_replace, right, when

PERIOD_COLUMNS = ("ano", "semestre")

_YEAR_SUFFIX_PATTERN = r"[_-]([0-9]{4})\z"


class Period(NamedTuple):
    """A half-year period, with predicates for comparing a row's period against it."""

    year: int
    half: int

    def __str__(self) -> str:
        return f"{self.year}-S{self.half}"

    @classmethod
    def parse(cls, label: str) -> Period:
        """Parse a label such as ``2022-S2``."""
        year, _, half = label.partition("-S")
        if not year.isdecimal() or half not in ("1", "2"):
            raise ValueError(f"expected a period such as 2022-S2, got {label!r}")
        return cls(int(year), int(half))

    @property
    def ordinal(self) -> int:
        """Sequential period index that increases by one every half-year."""
        return 2 * self.year + self.half

    def shifted(self, half_years: int) -> Period:
        year, half = divmod(self.ordinal + half_years - 1, 2)
        return Period(year, half + 1)

    def matches(self) -> Column:
        """Return a predicate that selects rows in this period."""
        return expr(f"ano = {self.year:d} AND semestre = {self.half:d}")

    def reached(self) -> Column:
        """Return a predicate that selects rows in or after this period."""
        return expr(
            f"ano > {self.year:d} OR (ano = {self.year:d} AND semestre >= {self.half:d})"
        )


def period_label(separator: str = "-S") -> Column:
    """Format a row's period as ``2022-S2`` by default, or as ``2022-2`` with a hyphen separator."""
    return concat("ano", lit(separator), "semestre")


def period_ordinal() -> Column:
    """Return a row's period index, as defined by ``Period.ordinal``."""
    return expr("2 * ano + semestre")


def strip_year_suffix(table_name: Column) -> Column:
    """Remove a trailing ``_YYYY`` or ``-YYYY`` from a table name."""
    return regexp_replace(table_name, _YEAR_SUFFIX_PATTERN, "")


def extract_year_suffix(table_name: Column) -> Column:
    """Return the year suffix of a table name, or null if it has none."""
    return when(
        table_name.rlike(_YEAR_SUFFIX_PATTERN), right(table_name, lit(4))
    ).try_cast("bigint")


def utc_now() -> Column:
    """Return the current UTC timestamp as a literal, so recomputed tasks produce the same value."""
    return lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
