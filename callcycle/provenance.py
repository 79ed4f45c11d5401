"""Fingerprint the code and settings behind a stored result, so any change invalidates it."""

from __future__ import annotations

import ast
import hashlib
import json
import logging
import re
from collections.abc import Mapping
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

log = logging.getLogger(__name__)

_IMPORT = re.compile(r"^ *((?:from \S+ )?import .+)$", re.MULTILINE)


def compute_digest(*values: object) -> str:
    """Return the SHA-256 digest of the values as JSON, with dates and decimals as strings."""
    return hashlib.sha256(
        json.dumps(values, default=str, sort_keys=True).encode()
    ).hexdigest()


@cache
def code_version(module: str) -> str:
    """Return a digest of a module's source and its transitive imports within this package.

    This avoids manual version bumps and dependency lists. Comments, docstrings and formatting are
    ignored.
    """
    return compute_digest(
        {file: _read_normalized_source(file) for file in get_transitive_modules(module)}
    )


def get_transitive_modules(module: str) -> set[str]:
    """Return a module, such as ``plans/staging.py``, and its transitive imports in this package."""
    visited, frontier = set(), {module}
    while frontier:
        visited |= frontier
        frontier = set().union(*map(_get_direct_imports, frontier)) - visited
    return visited


def find_changed_settings(
    previous: Mapping[str, object], current: Mapping[str, object]
) -> list[str]:
    """Log and return the names of the settings that differ from those of a stored result."""
    names = sorted(previous.keys() | current.keys())
    changed = [
        name
        for name in names
        if compute_digest(previous.get(name)) != compute_digest(current.get(name))
    ]
    if changed:
        log.warning(
            "changed since the last run, so files are read again: %s",
            ", ".join(changed),
        )
    return changed


def normalize_source(source: str) -> str:
    """Strip comments and docstrings from Python source and normalize its formatting."""
    tree = ast.parse(source)
    for node in ast.walk(tree):
        if isinstance(node, ast.Expr) and isinstance(node.value, ast.Constant):
            node.value.value = None
    return ast.unparse(tree)


def _module_path(module: str) -> Traversable:
    return resources.files(__package__).joinpath(module)


@cache
def _read_normalized_source(module: str) -> str:
    return normalize_source(_module_path(module).read_text("utf-8"))


def _get_direct_imports(module: str) -> set[str]:
    """Return the package files a module imports. Normalized imports are always single-line."""
    names = []
    for node in ast.parse(
        "\n".join(_IMPORT.findall(_read_normalized_source(module)))
    ).body:
        parent = [node.module] if isinstance(node, ast.ImportFrom) else []
        names += [*parent, *(".".join([*parent, alias.name]) for alias in node.names)]
    internal_names = (
        name.partition(".")[2] for name in names if name.startswith(f"{__package__}.")
    )
    files = (f"{name.replace('.', '/')}.py" for name in internal_names)
    return {file for file in files if _module_path(file).is_file()}
