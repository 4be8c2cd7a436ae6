"""Run scope of a lake build: which release year, region and language to keep."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scope:
    """Which titles a build keeps.

    ``year`` and ``region`` restrict the title dimension; ``None`` means no
    restriction.  ``language`` is the title language kept (compared exactly,
    so ``EN`` or `` en`` do not match ``en``).  With
    ``keep_unknown_language`` titles without a language are kept as well.
    """

    year: int | None = 2021
    region: str | None = "US"
    language: str = "en"
    keep_unknown_language: bool = False

    @classmethod
    def unscoped(cls) -> "Scope":
        return cls(year=None, region=None)

    def with_(self, **changes) -> "Scope":
        return replace(self, **changes)

    def language_predicate(self, language: Column) -> Column:
        keep = language == F.lit(self.language)
        if self.keep_unknown_language:
            keep = keep | language.isNull()
        return keep

    def place_predicate(self, region: Column, start_year: Column) -> Column:
        """Non-null region and year, then the scope's year and region."""
        keep = region.isNotNull() & start_year.isNotNull()
        if self.year is not None:
            keep = keep & (start_year == F.lit(self.year))
        if self.region is not None:
            keep = keep & (region == F.lit(self.region))
        return keep


DEFAULT_SCOPE = Scope()
