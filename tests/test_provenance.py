"""Tests that a step's code version changes if and only if the logic it runs changes."""

import shutil
import subprocess
import sys
from pathlib import Path

import pytest

import callcycle
from callcycle.provenance import normalize_source

PACKAGE_DIR = Path(callcycle.__file__).parent


def run_in_subprocess(statements: str, import_path: Path | str) -> list[str]:
    """Run code in a new interpreter with a directory or zip first on sys.path and return stdout tokens."""
    program = f"import sys; sys.path.insert(0, {str(import_path)!r}); {statements}"
    return subprocess.check_output([sys.executable, "-c", program], text=True).split()


def test_normalized_source_changes_only_when_logic_changes():
    baseline = normalize_source('def f():\n    "One."\n    return 1')
    assert (
        normalize_source('def f():\n    """Uno."""\n    # Why.\n    return (1)')
        == baseline
    )
    assert normalize_source('def f():\n    "One."\n    return 2') != baseline
