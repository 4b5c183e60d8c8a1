"""Argument and schema validation that fails fast, before any data is processed."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


def require_between(name: str, value: int, min_value: int, max_value: int) -> None:
    if not isinstance(value, int) or not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must be a whole number from {min_value} to {max_value}; got {value!r}"
        )


def require_columns(
    rows: DataFrame, required: Iterable[str], source: str = "the input"
) -> None:
    missing = sorted(set(required) - set(rows.columns))
    if missing:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
