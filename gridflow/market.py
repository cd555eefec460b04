"""Market time constants and the selection of market data that a run processes."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Market time is a fixed offset without daylight saving.
MARKET_TIME = timezone(timedelta(hours=10))

# Each reading covers one time slot.
SLOT = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SLOTS_PER_HOUR = HOUR // SLOT

POWER = "power"
EMISSIONS = "emissions"
METRICS = (POWER, EMISSIONS)


@dataclass(frozen=True)
class Selection:
    """Facility filters and time range to request. ``start`` is inclusive and ``end`` is exclusive."""

    network_id: str = "NEM"
    status_id: str = "operating"
    interval: str = "5m"
    start: datetime = datetime(2026, 5, 9, tzinfo=MARKET_TIME)
    end: datetime = datetime(2026, 5, 16, tzinfo=MARKET_TIME)

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("start and end need a time zone")
        if self.start >= self.end:
            raise ValueError("start must lie before end")

    @property
    def local_bounds(self) -> tuple[str, str]:
        """The start and end in the format the API expects: local time without a UTC offset."""
        return (
            self.start.replace(tzinfo=None).isoformat(),
            self.end.replace(tzinfo=None).isoformat(),
        )

    @property
    def period_name(self) -> str:
        """The time range formatted as a directory name."""
        return "-".join(
            f"{bound.astimezone(timezone.utc):%Y%m%dT%H%M%S}Z"
            for bound in (self.start, self.end)
        )


DEFAULT_SELECTION = Selection()
