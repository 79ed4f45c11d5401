"""Find an output's unreferenced version directories. Deleting them is left to the caller."""

from __future__ import annotations

from pyspark.sql import SparkSession

from callcycle.storage.linked import LinkedTable
from callcycle.storage.versions import VersionStore


def find_unreferenced_folders(spark: SparkSession, root: str) -> list[str]:
    """List older versions of an output and its linked tables that the latest doesn't reference.

    Versions left by interrupted runs are included once a later run has committed. Nothing newer
    than the latest commit is listed, since a run may still be writing it.
    """
    latest = VersionStore(spark, root).latest()
    if latest is None:
        return []
    carried_numbers = {
        number for parts in latest.carried.values() for number in parts.values()
    }
    referenced_by_dir = {latest.root: {latest.number, *carried_numbers}}
    for name in latest.links:
        referenced_by_dir[f"{latest.root}/{name}"] = LinkedTable(
            latest, name
        ).numbers_in_use()
    return [
        f"{directory}/version={number}"
        for directory, referenced in referenced_by_dir.items()
        for number in VersionStore(spark, directory).numbers()
        if number < max(referenced) and number not in referenced
    ]
