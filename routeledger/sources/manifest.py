"""The manifest of a stored table's partition directories, replaced atomically on every write."""

import json
from collections.abc import Mapping
from typing import Any, NamedTuple

from routeledger.sources.folders import Folder

_MANIFESTS_PER_DIR = 256


class ManifestEntry(NamedTuple):
    """A partition's data directory (`folder`, None if empty) and writer metadata (`note`)."""

    folder: str | None = None
    note: Any = None


class TableManifest:
    """Versioned manifest files, of which the highest version is current.

    Files are sharded across subdirectories to keep listings small.
    """

    def __init__(self, table: Folder):
        self._folder = table / "_manifests"

    def exists(self) -> bool:
        return self._number() > 0

    def entries(self) -> dict[str, ManifestEntry]:
        """Return the current entry for each partition that has data or metadata."""
        return self._entries_of(self._number())

    def commit(self, changes: Mapping[str, ManifestEntry]) -> None:
        """Commit all changes atomically. An empty entry removes its partition from the manifest."""
        version = self._number()
        entries = self._entries_of(version) | dict(changes)
        active_entries = {
            partition: entry
            for partition, entry in sorted(entries.items())
            if entry != ManifestEntry()
        }
        self._shelf(version + 1).publish(
            f"manifest-{version + 1:010}", json.dumps(active_entries)
        )

    def _shelf(self, version: int) -> Folder:
        return self._folder / f"shelf-{version // _MANIFESTS_PER_DIR:08}"

    def _number(self) -> int:
        for shard in sorted(self._folder.names("shelf-"), reverse=True):
            if latest := max((self._folder / shard).names("manifest-"), default=None):
                return int(latest.partition("-")[2])
        return 0

    def _entries_of(self, version: int) -> dict[str, ManifestEntry]:
        text = self._shelf(version).read(f"manifest-{version:010}") if version else "{}"
        return {
            partition: ManifestEntry(*entry)
            for partition, entry in json.loads(text).items()
        }
