"""Catalog of trainable model families, keyed by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from hourcast.errors import SettingsError
from hourcast.models.batches import Scales
from hourcast.models.features import (
    Summarizer,
    basis_summary,
    profile_summary,
    recurrent_summary,
)


@dataclass(frozen=True)
class ModelFamily:
    """A type of global forecaster that adds a weighted sum of features to the anchor from a history summary."""

    name: str
    summarize: Summarizer
    sees_weather: bool = False
    sees_calendar: bool = False

    def sees(self, scales: Scales) -> Scales:
        """Return `scales` restricted to this family's input columns."""
        names = [
            "y",
            *scales.weather * self.sees_weather,
            *scales.calendar * self.sees_calendar,
        ]
        return replace(scales, pooled={name: scales.pooled[name] for name in names})


COVARIATE = ModelFamily(
    "covariate", profile_summary, sees_weather=True, sees_calendar=True
)
COVARIATE_CV = replace(COVARIATE, name="covariate_cv")
CALENDAR_ONLY = ModelFamily("calendar", profile_summary, sees_calendar=True)
UNIVARIATE = ModelFamily("univariate", profile_summary)
BASIS = ModelFamily("basis", basis_summary)
RECURRENT = ModelFamily("recurrent", recurrent_summary)

FAMILIES = {
    family.name: family
    for family in (COVARIATE, BASIS, COVARIATE_CV, RECURRENT, CALENDAR_ONLY, UNIVARIATE)
}

# Models that `train` fits by default, in report order.
DEFAULT_MODELS = ("covariate", "basis", "covariate_cv", "recurrent")


def select_families(names: Sequence[str]) -> list[ModelFamily]:
    """Look up model families by name, dropping duplicates and raising `SettingsError` for unknown names."""
    unknown = [name for name in names if name not in FAMILIES]
    if unknown:
        raise SettingsError(
            f"Unknown model {', '.join(unknown)}; choose from {', '.join(FAMILIES)}"
        )
    return [FAMILIES[name] for name in dict.fromkeys(names)]
