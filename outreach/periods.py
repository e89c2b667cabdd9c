"""Date windows, and the splits that pair a feature window with the label window after it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from outreach.functions.sql import literal, map_values


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class DateWindow:
    """A range of whole days, inclusive at both ends."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"The window {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first_day}..{self.last_day}"

    @classmethod
    def parse(cls, text: str) -> DateWindow:
        """Parse a range such as `2023-06-01..2023-10-31`, or a calendar month such as `2023-11`."""
        first, separator, last = text.partition("..")
        if separator:
            return cls(date.fromisoformat(first), date.fromisoformat(last))
        return cls.month_of(date.fromisoformat(f"{text}-01"))

    @classmethod
    def month_of(cls, day: date) -> DateWindow:
        """Return the calendar month containing `day`."""
        last_day = (
            day.replace(day=31)
            if day.month == 12
            else first_of_month(day, 1) - timedelta(1)
        )
        return cls(first_of_month(day), last_day)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    @property
    def start(self) -> datetime:
        return datetime.combine(self.first_day, time.min)

    @property
    def end(self) -> datetime:
        return datetime.combine(self.last_day, time.max)

    def months(self) -> dict[str, DateWindow]:
        """Return the calendar months that make up the window, keyed by names such as `2023-11`."""
        months, day = {}, self.first_day
        while day <= self.last_day:
            month = months[f"{day:%Y-%m}"] = DateWindow.month_of(day)
            day = first_of_month(day, 1)
        if self.first_day.day != 1 or month.last_day != self.last_day:
            raise ValueError(f"The window {self} does not consist of whole months")
        return months

    def holds(self, timestamp_column: str) -> str:
        """Build a range filter on the untransformed column, which allows predicate pushdown."""
        return f"({timestamp_column} >= {literal(self.start)} AND {timestamp_column} <= {literal(self.end)})"


@dataclass(frozen=True)
class Split:
    """Behaviour observed during `features` is used to predict the preference during `labels`."""

    name: str
    features: DateWindow
    labels: DateWindow

    def __post_init__(self) -> None:
        if self.features.last_day >= self.labels.first_day:
            raise ValueError(
                f"Split '{self.name}' would leak: its feature window {self.features} "
                f"must end before its label window {self.labels} starts"
            )

    def __str__(self) -> str:
        return f"{self.name},{self.features},{self.labels}"

    @classmethod
    def parse(cls, text: str) -> Split:
        """Parse a name and two windows, such as `train,2023-06-01..2023-10-31,2023-11`."""
        name, features, labels = text.rsplit(",", 2)
        return cls(name, DateWindow.parse(features), DateWindow.parse(labels))


TRAIN = Split(
    "train", DateWindow.parse("2023-06-01..2023-10-31"), DateWindow.parse("2023-11")
)
HOLDOUT = Split(
    "holdout", DateWindow.parse("2023-07-01..2023-11-30"), DateWindow.parse("2023-12")
)
SPLITS = (TRAIN, HOLDOUT)

# A single window, or named windows that are processed in one scan and identified by `split_name`.
Windows = DateWindow | Mapping[str, DateWindow]


def feature_windows(*splits: Split) -> Windows:
    return {split.name: split.features for split in splits}


def label_windows(*splits: Split) -> Windows:
    return {split.name: split.labels for split in splits}


def rolling_splits(history: DateWindow, lookback_months: int) -> list[Split]:
    """Return one split per month of `history` after the first, with features from prior months."""
    splits = []
    month = first_of_month(history.first_day, 1)
    while month <= history.last_day:
        start = max(history.first_day, first_of_month(month, -lookback_months))
        feature_window = DateWindow(start, month - timedelta(1))
        splits.append(
            Split(f"{month:%Y-%m}", feature_window, DateWindow.month_of(month))
        )
        month = first_of_month(month, 1)
    return splits


def trailing_windows(
    history: DateWindow, lookback_months: int
) -> dict[str, DateWindow]:
    """Return a `lookback_months` window ending in each month of `history`, clipped to `history`."""
    if lookback_months < 1:
        raise ValueError(f"A window needs at least one month, got {lookback_months}")

    def build_trailing_window(month: DateWindow) -> DateWindow:
        start = first_of_month(month.first_day, 1 - lookback_months)
        return DateWindow(max(history.first_day, start), month.last_day)

    return map_windows(history.months(), build_trailing_window)


def months_in_windows(windows: Windows) -> dict[str, DateWindow]:
    """Return the distinct calendar months covered by `windows`."""
    if isinstance(windows, DateWindow):
        return windows.months()
    return {
        name: month
        for window in windows.values()
        for name, month in window.months().items()
    }


def map_windows(
    windows: Windows, transform: Callable[[DateWindow], DateWindow]
) -> Windows:
    if isinstance(windows, DateWindow):
        return transform(windows)
    return {name: transform(window) for name, window in windows.items()}


def per_window_expression(
    windows: Windows, get_value: Callable[[DateWindow], object]
) -> str:
    """Build an expression for a constant that depends on the row's window."""
    if isinstance(windows, DateWindow):
        return literal(get_value(windows))
    return map_values(
        "split_name", {name: get_value(window) for name, window in windows.items()}
    )


def explode_windows(df: DataFrame, windows: Windows) -> DataFrame:
    """Repeat every row once per window."""
    if isinstance(windows, DateWindow):
        return df
    return df.selectExpr(f"explode({literal(list(windows))}) AS split_name", "*")


def assign_to_windows(
    events: DataFrame, timestamp_column: str, windows: Windows
) -> DataFrame:
    """Return each event once per window that contains it."""
    if isinstance(windows, DateWindow):
        return events.filter(windows.holds(timestamp_column))
    span = DateWindow(
        min(window.first_day for window in windows.values()),
        max(window.last_day for window in windows.values()),
    )
    start = per_window_expression(windows, lambda window: window.start)
    end = per_window_expression(windows, lambda window: window.end)
    exploded = explode_windows(events.filter(span.holds(timestamp_column)), windows)
    return exploded.filter(
        f"{timestamp_column} >= {start} AND {timestamp_column} <= {end}"
    )


def split_key(df: DataFrame) -> list[str]:
    """Return the column that identifies a row's window, or no columns for a single-window table."""
    return ["split_name"] if "split_name" in df.columns else []


def customer_key(df: DataFrame) -> list[str]:
    """Return the columns that identify one customer in one window."""
    return [*split_key(df), "customer_id"]


def collect_per_split(summary: DataFrame, column: str) -> str:
    """Collect a summary with one row per window and return `column` as a per-window literal."""
    rows = summary.collect()
    if split_key(summary):
        return map_values("split_name", {row.split_name: row[column] for row in rows})
    return literal(rows[0][column])
