"""Immutable configuration of the forecast's business rules."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal, get_args

ZeroTrim = Literal["leading", "both"]
SegmentSource = Literal["group", "map"]


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast settings. The defaults reproduce the established method.

    Attributes:
        horizons: Maximum reporting lag in months, keyed by exact segment name.
        default_horizon: Horizon for segments not listed in ``horizons``.
        padded_sources: Source systems that zero-pad their claim numbers.
        cat_perils: Raw perils classified as catastrophes unless overridden by an actuary.
        excluded_carriers: Carriers excluded from premium and exposure.
        experience_start: First month whose claim frequency is used in the forecast.
        rounding_offset: Added to each run-off cell before it is rounded down.
        premium_snapshot: Ledger snapshot to use for all runs, overriding the per-run snapshot.
        pattern_zero_trim: Which zeros the pattern stage strips from a padded claim number. The
            other stages always strip only leading zeros.
        pattern_segment_source: Whether the pattern stage selects claims by their own peril
            group or, like the other stages, through the peril map.
        keep_zero_months: Whether months without claims count towards the mean frequency.
        fill_runoff: Whether plan months after the run-off get totals rather than nulls.
    """

    horizons: Mapping[str, int] = field(default_factory=lambda: {"Water": 12})
    default_horizon: int = 18
    padded_sources: tuple[str, ...] = ("tpa_padded",)
    cat_perils: tuple[str, ...] = ("wind", "hail")
    excluded_carriers: tuple[str, ...] = ("ostrevane",)
    experience_start: date = date(2019, 1, 1)
    rounding_offset: float = 0.6
    premium_snapshot: date | None = None
    pattern_zero_trim: ZeroTrim = "both"
    pattern_segment_source: SegmentSource = "group"
    keep_zero_months: bool = False
    fill_runoff: bool = False

    def __post_init__(self) -> None:
        if self.pattern_zero_trim not in get_args(ZeroTrim):
            raise ValueError(f"pattern_zero_trim must be one of {get_args(ZeroTrim)}")
        if self.pattern_segment_source not in get_args(SegmentSource):
            raise ValueError(
                f"pattern_segment_source must be one of {get_args(SegmentSource)}"
            )
        if any(
            months < 0 for months in (self.default_horizon, *self.horizons.values())
        ):
            raise ValueError("a horizon cannot be negative")
        if not 0 <= self.rounding_offset < 1:
            raise ValueError("rounding_offset must be at least 0 and below 1")

    def aligned(self) -> ForecastConfig:
        """Return a copy with the established method's inconsistencies corrected."""
        return replace(
            self,
            pattern_zero_trim="leading",
            pattern_segment_source="map",
            keep_zero_months=True,
            fill_runoff=True,
        )

    @classmethod
    def from_toml(cls, text: str) -> ForecastConfig:
        """Parse a config from a TOML document whose keys are the attribute names."""
        settings = tomllib.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
        )


DEFAULT_CONFIG = ForecastConfig()
