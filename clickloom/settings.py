"""Business parameters for feature computation."""

import json
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path

# Page modules with a dedicated click-share column, most clicked first.
MAIN_CLICK_MODULES = (
    0,
    216,
    217,
    27,
    26,
    218,
    211,
    24,
    29,
    21,
    111,
    17,
    210,
    219,
    222,
    23,
    19,
    31,
    220,
    13,
)

# Review snapshot dates: eleven Mondays, then the log's last day.
REVIEW_SNAPSHOT_DATES = (
    *(date(2016, 2, 1) + timedelta(weeks=week) for week in range(11)),
    date(2016, 4, 15),
)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all operators. Override values with `dataclasses.replace`.

    Attributes:
        target_category: The category to predict purchases for.
        user_row_limit: Users with at least this many actions and no purchases are outliers (likely crawlers).
        sku_row_limit: Products with at least this many actions and no purchases are outliers (likely dead listings).
        new_user_since: Users first seen on or after this date are exempt from outlier filtering, as they have not
            had time to buy.
        daily_decay: The daily exponential decay factor applied to an action's weight.
        decay_span: The (start, end) range for standalone decayed counts, in days before the window end. If empty,
            the whole window is used. Weights are always relative to the window end.
        missing: The sentinel value for a missing time gap or second peak.
        click_modules: The page modules that get a click-share column.
        newcomer_days: The maximum lookback, in days, for the new-user and new-pair flags.
        review_calendar: The review snapshot dates. If empty, every date in the data is used.
    """

    target_category: int = 8
    user_row_limit: int = 2500
    sku_row_limit: int = 5000
    new_user_since: date = date(2016, 4, 7)
    daily_decay: float = 0.95
    decay_span: tuple[int, ...] = ()
    missing: int = 9999
    click_modules: tuple[int, ...] = MAIN_CLICK_MODULES
    newcomer_days: int = 9
    review_calendar: tuple[date, ...] = REVIEW_SNAPSHOT_DATES

    def __post_init__(self) -> None:
        if not 0 < self.daily_decay <= 1:
            raise ValueError(f"daily_decay must lie in (0, 1], not {self.daily_decay}")
        if self.decay_span and not (
            len(self.decay_span) == 2 and self.decay_span[0] > self.decay_span[1] >= 0
        ):
            raise ValueError(
                f"decay_span must be two numbers of days, the greater first, not {self.decay_span}"
            )
        if self.newcomer_days < 1:
            raise ValueError(
                f"newcomer_days must be at least 1, not {self.newcomer_days}"
            )
        if not self.click_modules:
            raise ValueError("click_modules must not be empty")

    @classmethod
    def load(cls, path: str) -> "Settings":
        """Load settings from a JSON file. Dates are ISO strings, and omitted fields keep their defaults."""
        fields = json.loads(Path(path).read_text())
        parsers = {
            "new_user_since": date.fromisoformat,
            "decay_span": tuple,
            "click_modules": tuple,
            "review_calendar": lambda dates: tuple(map(date.fromisoformat, dates)),
        }
        return cls(
            **fields
            | {
                name: parse(fields[name])
                for name, parse in parsers.items()
                if name in fields
            }
        )


DEFAULTS = Settings()
