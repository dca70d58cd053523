"""SQL expressions for dashboard labels, calendar periods and durations."""

from __future__ import annotations


def normalize_label(text: str) -> str:
    """Trim and lowercase free text, returning null if the result is empty."""
    return f"nullif(lower(trim({text})), '')"


def label_or_unknown(text: str) -> str:
    """Normalize a label, defaulting to ``unknown`` if it is null or blank."""
    return f"coalesce({normalize_label(text)}, 'unknown')"


def month_of(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its calendar month."""
    return f"trunc(CAST({timestamp} AS date), 'month')"


def quarter_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its calendar quarter."""
    return f"trunc(CAST({timestamp} AS date), 'quarter')"


def month_index(timestamp: str) -> str:
    """Return an index that increases by one with each calendar month."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"


def longest_consecutive_run(numbers: str) -> str:
    """Return the length of the longest consecutive run in a sorted, distinct array; 0 if empty."""
    # The run ending at index i is longer than `best` if numbers[i] - numbers[i - best] == best.
    indices = f"transform({numbers}, (n, i) -> i)"
    is_longer = f"{numbers}[i] - {numbers}[i - best] = best"
    return f"aggregate({indices}, 0, (best, i) -> if({is_longer}, best + 1, best))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact wall-clock seconds between two ``timestamp_ntz`` values, as a decimal.

    ``timestampdiff`` would convert through the session time zone and be skewed by DST transitions.
    """
    return f"CAST({end} - {start} AS decimal(20, 6))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional wall-clock hours between two ``timestamp_ntz`` values."""
    return f"(CAST({seconds_between(start, end)} AS double) / 3600)"
