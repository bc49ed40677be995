"""Generate command-line options from a job's function signature."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tillhouse.periods import Period


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into UTC, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def period(text: str) -> Period:
    """Parse a ``FIRST..LAST`` date range or a single date."""
    first, _, last = text.partition("..")
    return Period(date.fromisoformat(first), date.fromisoformat(last or first))


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return timedelta(hours=float(text))


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair. The value may contain equals signs."""
    key, value = text.split("=", 1)
    return key, value


# Maps each parameter type to its parser function and argparse metavar.
_OPTION_PARSERS: dict[type, tuple[Callable[[str], Any], str]] = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "NUMBER"),
    Decimal: (Decimal, "AMOUNT"),
    Fraction: (Fraction, "SHARE"),
    date: (date.fromisoformat, "DAY"),
    datetime: (utc_time, "TIME"),
    timedelta: (hours, "HOURS"),
    Period: (period, "FIRST..LAST"),
}


def add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter that has a default value and a supported type."""
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "lake_root":
            parser.add_argument(
                "--lake", dest=name, help="storage root (default: a throwaway one)"
            )
        elif parameter.default is not parameter.empty and (
            kwargs := _get_argparse_kwargs(type_hints[name])
        ):
            flag = f"--{name.replace('_', '-')}"
            help_text = f"default: {_format_value(parameter.default)}"
            parser.add_argument(
                flag, default=argparse.SUPPRESS, help=help_text, **kwargs
            )


def get_job_arguments(options: argparse.Namespace, job: Callable) -> dict[str, Any]:
    """Return the parsed options that match the job's parameters."""
    parameters = inspect.signature(job).parameters
    return {name: value for name, value in vars(options).items() if name in parameters}


def _get_argparse_kwargs(kind: Any) -> dict[str, Any]:
    if kind in _OPTION_PARSERS:
        converter, metavar = _OPTION_PARSERS[kind]
        return {"type": converter, "metavar": metavar}
    inner_kwargs = _get_argparse_kwargs(get_args(kind)[0]) if get_args(kind) else {}
    if inner_kwargs and get_origin(kind) is Sequence:
        return inner_kwargs | {"nargs": "+"}
    if inner_kwargs and get_origin(kind) is UnionType:
        return inner_kwargs | {
            "type": lambda text: None if text == "none" else inner_kwargs["type"](text)
        }
    return {}


def _format_value(value: object) -> str:
    match value:
        case None:
            return "none"
        case tuple():
            return " ".join(map(_format_value, value))
        case Period(first=first, last=last):
            return f"{first}..{last}"
        case datetime():
            return value.isoformat(timespec="minutes")
        case timedelta():
            return f"{value / timedelta(hours=1):g}"
    return str(value)
