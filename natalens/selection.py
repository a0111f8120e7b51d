"""Filter parameters for reports, downloads and share charts."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from natalens import domain


@dataclass(frozen=True)
class Selection:
    """Validated filters for death type, year, location, weight bands, races and causes.

    ``year=None`` selects the latest year in the fact table. ``regions`` applies at the national level only.
    ``state`` is the state's name, not its abbreviation. ``causes`` applies to shares only, where unselected
    causes are grouped together rather than dropped. An empty set of regions, bands or races selects nothing.
    """

    death_type: str = domain.FETAL
    year: int | None = None
    level: str = domain.NATIONAL
    state: str | None = None
    municipality: str | None = None
    regions: Sequence[str] = domain.REGIONS
    weight_bands: Sequence[str] = domain.WEIGHT_BANDS
    races: Sequence[str] = domain.RACES
    causes: Sequence[str] = domain.CAUSE_KEYS

    def __post_init__(self) -> None:
        _require_known("death type", [self.death_type], domain.STORED_TYPES_BY_CHOICE)
        _require_known("level", [self.level], domain.PLACE_KEYS)
        _require_known("region", self.regions, domain.REGIONS)
        _require_known("weight band", self.weight_bands, domain.WEIGHT_BANDS)
        _require_known("race", self.races, domain.RACES)
        _require_known("cause", self.causes, domain.CAUSE_KEYS)
        if self.level != domain.NATIONAL and self.state is None:
            raise ValueError(f"level {self.level!r} needs a state")
        if self.level == domain.MUNICIPAL and self.municipality is None:
            raise ValueError(f"level {self.level!r} needs a municipality")
        if self.level == domain.NATIONAL and self.state is not None:
            raise ValueError(f"level {self.level!r} takes no state")
        if self.level != domain.MUNICIPAL and self.municipality is not None:
            raise ValueError(f"level {self.level!r} takes no municipality")

    @property
    def stored_types(self) -> tuple[str, ...]:
        return domain.STORED_TYPES_BY_CHOICE[self.death_type]

    @property
    def system(self) -> str:
        """The source system that records deaths of the selected type."""
        return (
            domain.FETAL_SYSTEM
            if self.death_type == domain.FETAL
            else domain.INFANT_SYSTEM
        )

    @property
    def place_name(self) -> str:
        return self.municipality or self.state or domain.NATIONAL


def _require_known(
    label: str, values: Collection[str], allowed: Collection[str]
) -> None:
    unknown = [value for value in values if value not in allowed]
    if unknown:
        raise ValueError(f"unknown {label} {unknown[0]!r}; choose from {list(allowed)}")
