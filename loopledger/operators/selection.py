"""Detector and year filters that define the scope of a job."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopledger.sources.tables import SourceTables

DetectorId = int | str | None
Years = int | Iterable[int] | None

_ID_RANGE = range(-(2**63), 2**63)
_YEAR_RANGE = range(10_000)


@dataclass(frozen=True)
class Selection:
    """Optional filters on a detector id and on either a start year or an explicit list of years."""

    detector_id: int | None = None
    first_year: int | None = None
    listed_years: tuple[int, ...] | None = None

    @classmethod
    def of(cls, detector_id: DetectorId = None, years: Years = None) -> Selection:
        """Validate the arguments and build a selection.

        The id is an integer or numeric string; 0 is a valid id. A single year selects that year and
        all later ones; a list selects exactly those years, so an empty list selects nothing.
        """
        if isinstance(detector_id, str) and re.fullmatch("-?[0-9]+", detector_id):
            detector_id = int(detector_id)
        if detector_id is not None:
            detector_id = _parse_int(detector_id, "a detector id", _ID_RANGE)
        if years is None:
            return cls(detector_id)
        if isinstance(years, Iterable) and not isinstance(years, str | bytes):
            return cls(
                detector_id,
                listed_years=tuple(
                    sorted({_parse_int(year, "a year", _YEAR_RANGE) for year in years})
                ),
            )
        return cls(detector_id, first_year=_parse_int(years, "a year", _YEAR_RANGE))

    @property
    def doc_id(self) -> str | None:
        """The id of the selected detector's document."""
        return None if self.detector_id is None else str(self.detector_id)

    @property
    def limits_years(self) -> bool:
        return self.first_year is not None or self.listed_years is not None

    def releases(self, versions: DataFrame) -> DataFrame:
        """Return the selected release rows. Year filters use date ranges to allow predicate pushdown."""
        df = self._of_detector(versions, "id")
        version = F.col("version")
        if self.first_year is not None:
            return df.filter(version >= _year_start_date(self.first_year))
        if self.listed_years is None:
            return df
        if not self.listed_years:
            return df.filter(F.lit(False))
        return df.filter(
            (version >= _year_start_date(self.listed_years[0]))
            & (version < _year_start_date(self.listed_years[-1] + 1))
            & F.year(version).isin(*self.listed_years)
        )

    def narrow(self, source: SourceTables) -> SourceTables:
        """Filter the source tables by this selection, before any join or aggregation."""
        return replace(
            source,
            detectors=self._of_detector(source.detectors, "id"),
            detector_versions=self.releases(source.detector_versions),
            point_links=self._of_detector(source.point_links, "vds_id"),
            detector_types=self._of_detector(source.detector_types, "vds_id"),
            detector_districts=self._of_detector(source.detector_districts, "vds_id"),
            detector_freeways=self._of_detector(source.detector_freeways, "vds_id"),
        )

    def _of_detector(self, df: DataFrame, id_column: str) -> DataFrame:
        return (
            df
            if self.detector_id is None
            else df.filter(F.col(id_column) == self.detector_id)
        )


def find_busiest_detector(detectors: DataFrame, versions: DataFrame) -> int | None:
    """Return the id of the detector with the most release rows (lowest id on ties), or None if none has releases."""
    counts = versions.groupBy("id").count().join(detectors, "id", "left_semi")
    top_detector = counts.orderBy(F.desc("count"), "id").first()
    return top_detector.id if top_detector else None


def _parse_int(value: object, label: str, valid_range: range) -> int:
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"{label} must be a whole number, not {value!r}")
    if int(value) not in valid_range:
        raise ValueError(
            f"{label} must be from {valid_range[0]} to {valid_range[-1]}, not {value}"
        )
    return int(value)


def _year_start_date(year: int) -> Column:
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))
