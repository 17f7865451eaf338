"""Loading and validation of job settings."""

import json
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

Settings = Mapping[str, Any]


class SettingsError(ValueError):
    """Raised when settings are missing, unknown or of the wrong type."""


def validate_settings(
    section: str,
    settings: Any,
    required: Mapping[str, type],
    optional: Mapping[str, type],
) -> None:
    """Raise :class:`SettingsError` for missing required values, unknown keys or incorrect types."""
    if not isinstance(settings, Mapping):
        raise SettingsError(f"{section}: expected a mapping")
    types = {**required, **optional}
    errors = [
        f"'{name}' is required" for name in required if settings.get(name, "") == ""
    ]
    for name, value in settings.items():
        if name not in types:
            errors.append(f"'{name}' is not a setting")
        elif not isinstance(value, types[name]) or (
            types[name] is int and isinstance(value, bool)
        ):
            errors.append(f"'{name}' must be of type {types[name].__name__}")
    if errors:
        raise SettingsError(f"{section}: {'; '.join(errors)}")


def resolve_type(section: str, settings: Settings, choices: Mapping[str, Any]) -> Any:
    """Return the entry in ``choices`` selected by the ``type`` setting."""
    name = settings.get("type")
    if not isinstance(name, str) or name not in choices:
        raise SettingsError(
            f"{section}: type {name!r} is not one of {', '.join(sorted(choices))}"
        )
    return choices[name]


def load_settings(path: str) -> Settings:
    """Load settings from a ``.toml``, ``.json`` or ``.yaml`` file. YAML requires PyYAML."""
    file = Path(path)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _yaml,
        ".yml": _yaml,
    }
    if file.suffix not in parsers:
        raise SettingsError(f"{path}: expected one of {', '.join(parsers)}")
    try:
        return parsers[file.suffix](file.read_text(encoding="utf-8"))
    except (OSError, ValueError, ImportError) as error:
        raise SettingsError(f"{path}: {error}") from error


def _yaml(text: str) -> Settings:
    import yaml

    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
