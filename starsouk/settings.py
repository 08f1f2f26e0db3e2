"""Per-shop pipeline settings: source date formats and the calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from starsouk.functions.dates import ISO_DATE

# Start and end dates of the Ramadan periods flagged by default.
RAMADAN_PERIODS = (
    (date(2023, 3, 22), date(2023, 4, 20)),
    (date(2024, 3, 11), date(2024, 4, 9)),
    (date(2025, 3, 1), date(2025, 3, 29)),
)


@dataclass(frozen=True)
class Calendar:
    """Date range and Ramadan periods for the date dimension. All bounds are inclusive."""

    start: date = date(2019, 1, 1)
    end: date = date(2030, 12, 31)
    ramadan: tuple[tuple[date, date], ...] = RAMADAN_PERIODS

    def __post_init__(self) -> None:
        for start, end in ((self.start, self.end), *self.ramadan):
            if start > end:
                raise ValueError(
                    f"The period from {start} to {end} ends before it starts"
                )


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run.

    Date formats are tried in order; see :func:`starsouk.functions.dates.parse_date`.
    """

    customer_dates: tuple[str, ...] = (ISO_DATE,)
    product_dates: tuple[str, ...] = (ISO_DATE,)
    calendar: Calendar = Calendar()


DEFAULTS = Settings()
