"""Application settings, stored in the Spark configuration as ``spark.tallyhouse.<section>.<key>``.

Settings can come from ``--conf``, a properties file, or a TOML or YAML file passed on the
command line. In its logs, Spark redacts values whose key contains password, secret or token.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

PREFIX = "spark.tallyhouse."


class ConfigError(ValueError):
    """Raised when a required setting is missing or invalid."""


def get_config_section(spark: SparkSession, section: str) -> dict[str, str]:
    """Return a section's settings without the key prefix, or an empty dict if none are set."""
    prefix = f"{PREFIX}{section}."
    # Avoid spark.conf.getAll, which makes several JVM calls for every setting in the session.
    keys = spark._jconf.getAllConfs().keys().mkString("\n").splitlines()
    return {
        key.removeprefix(prefix): spark.conf.get(key)
        for key in keys
        if key.startswith(prefix)
    }


def require_settings(settings: Mapping[str, object], section: str, *keys: str) -> None:
    """Fail fast with `ConfigError` if any of ``keys`` is missing or empty in the section."""
    missing = [f"{section}.{key}" for key in keys if not settings.get(key)]
    if missing:
        raise ConfigError(f"missing settings: {', '.join(missing)}")


def read_config_file(path: str) -> dict[str, str]:
    """Read Spark settings from a TOML or YAML file with one table per section."""
    file = Path(path)
    text = file.read_text(encoding="utf-8")
    sections = (
        _parse_yaml(text) if file.suffix in (".yaml", ".yml") else tomllib.loads(text)
    )
    return dict(_flatten(sections, PREFIX))


def _parse_yaml(text: str) -> Mapping:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "reading YAML settings needs PyYAML; TOML needs nothing"
        ) from error
    return yaml.safe_load(text) or {}


def _flatten(values: Mapping, prefix: str):
    for key, value in values.items():
        if isinstance(value, Mapping):
            yield from _flatten(value, f"{prefix}{key}.")
        elif value is not None:
            yield f"{prefix}{key}", (
                str(value).lower() if isinstance(value, bool) else str(value)
            )
