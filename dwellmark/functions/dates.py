"""Date expressions for a listing's time dimension, derived from its snapshot folder name."""

from dwellmark.functions.sql import literal

_DATE_PREFIX_PATTERN = literal(r"\A(?!0000)[0-9]{4}_[0-9]{2}_[0-9]{2}")


def snapshot_date(folder: str) -> str:
    """Parse the YYYY_MM_DD prefix of a folder name as a date. Return null if it is missing or invalid."""
    return f"if({folder} RLIKE {_DATE_PREFIX_PATTERN}, try_cast(replace(left({folder}, 10), '_', '-') AS date), NULL)"


def month_number(year: str, month: str) -> str:
    """Return the number of months since year 0, so month differences can be computed by subtraction."""
    return f"(bigint({year}) * 12 + {month} - 1)"


def month_number_from_date(date: str) -> str:
    """Return the ``month_number`` of a date."""
    return month_number(f"year({date})", f"month({date})")
