"""JSON configuration for the command-line interface."""

import json
import os
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, Self

from spotbook.sources.database import Database
from spotbook.sources.landing import Landing, ObjectStore
from spotbook.sources.rate_service import RateService


class ConfigError(ValueError):
    """Raised when the configuration cannot be loaded or a required setting is missing."""


@dataclass(frozen=True)
class Config:
    """Settings for one environment. Each section is optional until a command needs it.

    ``spark`` holds the arguments of ``build_session``, ``inputs`` is the directory of the feed and
    request tables, and ``landings`` maps each profile to its landing zone.
    """

    spark: dict[str, Any] = field(default_factory=dict)
    warehouse: str | None = None
    inputs: str | None = None
    landings: dict[str, Landing] = field(default_factory=dict)
    database: Database | None = None
    rate_service: RateService | None = None

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a file, expanding ``${NAME}`` environment variables so it need not hold secrets."""
        try:
            sections = json.loads(Path(path).read_text(), object_hook=_expand_env_vars)
            sections["landings"] = {
                profile: _landing(**options)
                for profile, options in sections.get("landings", {}).items()
            }
            for name, section_cls in (
                ("database", Database),
                ("rate_service", RateService),
            ):
                if name in sections:
                    sections[name] = section_cls(**sections[name])
            return cls(**sections)
        except (OSError, TypeError, ValueError) as exc:
            raise ConfigError(f"{path}: {exc}") from exc

    def require(self, section: str) -> Any:
        """Return a required section, raising ``ConfigError`` if it is not set."""
        if (value := getattr(self, section)) is None:
            raise ConfigError(f"this command needs {section!r} in the configuration")
        return value

    def landing(self, profile: str) -> Landing:
        """Return the landing zone configured for a profile."""
        if profile not in self.landings:
            raise ConfigError(
                f"no landing for {profile!r}; there are {sorted(self.landings)}"
            )
        return self.landings[profile]


def _expand_env_vars(values: dict[str, Any]) -> dict[str, Any]:
    return {
        name: os.path.expandvars(value) if isinstance(value, str) else value
        for name, value in values.items()
    }


def _landing(object_store: dict[str, str] | None = None, **kwargs: Any) -> Landing:
    return Landing(object_store=object_store and ObjectStore(**object_store), **kwargs)
