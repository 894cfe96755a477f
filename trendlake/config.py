"""Settings shared by every job, defaulting to the collectors' schedule."""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Lake categories. `trending` holds every non-hashtag row with a volume and
# overlaps `top_trending` and `low_trending`, so reports never read it.
HASHTAGS = "hashtags"
EMERGING = "emerging_trends"
TRENDING = "trending"
TOP = "top_trending"
LOW = "low_trending"
CATEGORIES = (EMERGING, TRENDING, HASHTAGS, TOP, LOW)
REPORT_CATEGORIES = (HASHTAGS, TOP, LOW, EMERGING)

# Share of each category's latest rows kept by the latest-snapshot reports.
DEFAULT_FRACTIONS = MappingProxyType({HASHTAGS: 0.6, TOP: 0.7, LOW: 0.7, EMERGING: 0.7})


@dataclass(frozen=True)
class LakeConfig:
    """Time zone, poll cadence, sampling and retention of one deployment."""

    tz: str = "Africa/Lagos"
    cadence_minutes: int = 15
    retention_days: int = 30
    seed: int = 42
    fractions: Mapping[str, float] = field(default_factory=lambda: DEFAULT_FRACTIONS)

    @property
    def hours_per_row(self) -> float:
        """Hours one snapshot row stands for."""
        return self.cadence_minutes / 60.0


DEFAULT = LakeConfig()
