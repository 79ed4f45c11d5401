"""Tables whose changes become visible only when the output version linking them is committed."""

from __future__ import annotations

from collections.abc import Sequence

from callcycle.storage.tables import MergeOnReadTable
from callcycle.storage.versions import Version


class LinkedTable(MergeOnReadTable):
    """A table under an output's root, pinned to the snapshot linked by one output version.

    This lets several tables change in one atomic commit. Writes from an interrupted run are never
    linked, so they are invisible to readers and to the next run.
    """

    def __init__(self, version: Version, name: str, n_folders: int = 0):
        self._link = link = version.links[name]
        root = f"{version.root}/{name}"
        super().__init__(
            version.spark, root, link["key"], link["partition_by"], n_folders
        )

    @classmethod
    def continued(
        cls,
        version: Version,
        name: str,
        previous: Version | None,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        n_folders: int = 0,
    ) -> LinkedTable:
        """Link a new version to the table's snapshot in ``previous``, or else to an empty table."""
        number = (
            previous.links[name]["number"]
            if previous and name in previous.links
            else None
        )
        version.links[name] = {
            "number": number,
            "key": key,
            "partition_by": partition_by,
        }
        return cls(version, name, n_folders)

    def numbers_in_use(self) -> set[int]:
        """Return the numbers of the table versions that make up this snapshot."""
        return {version.number for version in self._live_versions()}

    def _latest(self) -> Version | None:
        return self._link["number"] and self._versions.get(self._link["number"])

    def _commit(self, *args, **kwargs) -> int:
        self._link["number"] = super()._commit(*args, **kwargs)
        return self._link["number"]
