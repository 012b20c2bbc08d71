"""Job settings, resolved from arguments first and then from environment variables."""

import os
from collections.abc import Mapping
from datetime import UTC, date, datetime

RUN_DATE_ENV_VAR = "DUEBOOK_RUN_DATE"
SHARED_FOLDER_ENV_VAR = "DUEBOOK_SHARED_DIR"
SALT_ENV_VAR = "ANON_SALT"
NEXT_SALT_ENV_VAR = "ANON_SALT_NEXT"

_fallbacks: dict[str, str] = {}


def set_fallbacks(values: Mapping[str, str]) -> None:
    """Register fallback values for unset environment variables, keyed by variable name."""
    _fallbacks.update(values)


def get_setting(variable: str) -> str | None:
    """Return the value of an environment variable, or its fallback if it is unset."""
    return os.environ.get(variable, _fallbacks.get(variable))


def resolve_run_date(run_date: date | None = None) -> date:
    """Resolve the run date from the argument, then ``DUEBOOK_RUN_DATE``, then today in UTC."""
    if run_date is not None:
        return run_date
    date_str = get_setting(RUN_DATE_ENV_VAR)
    return date.fromisoformat(date_str) if date_str else datetime.now(UTC).date()


def resolve_salt(salt: str | None = None, variable: str = SALT_ENV_VAR) -> str:
    """Resolve the pseudonymization salt. It has no default: unsalted hashes are easy to reverse."""
    if salt is None:
        salt = get_setting(variable)
    if not salt:
        raise ValueError(f"A non-empty salt is required: set {variable} or pass one.")
    return salt
