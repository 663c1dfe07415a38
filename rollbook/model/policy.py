"""The policy intervention whose effect is estimated."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from rollbook.functions.periods import Period

ENROLLED = "matriculados"


@dataclass(frozen=True)
class Policy:
    """A policy that applies to the ``treated`` sector from ``start`` onward, but not to the ``control`` sector."""

    start: Period
    treated: str
    control: str

    def is_treated(self) -> Column:
        return col("sector") == self.treated

    def is_control(self) -> Column:
        return col("sector") == self.control

    def is_compared(self) -> Column:
        """Return true for treated and control rows. Other and unknown sectors are excluded from estimation."""
        return col("sector").isin(self.treated, self.control)


# Default policy: public (treated) vs. private (control) institutions, starting in the second half of 2022.
PUBLIC_SECTOR_POLICY = Policy(Period(2022, 2), treated="Oficial", control="Privada")
