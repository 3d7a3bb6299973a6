"""Publish data atomically by writing to a new folder and then committing a version manifest.

Spark's ``overwrite`` mode clears its target before the first row is computed, so a malformed value
or a cluster failure would leave an empty table. Here every write goes to a new folder under
``data`` and becomes visible only when a numbered JSON manifest under ``_versions`` references it.
Readers always see a consistent snapshot. No data is renamed, so this also suits object stores.

Nothing is ever deleted. :meth:`VersionStore.superseded` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Version:
    """The manifest of a published snapshot.

    Attributes:
        number: Version number, starting at 1. Version 0 means nothing has been published yet.
        folders: Data folders, relative to the store location.
        schema: The declared schema, including column comments, in Spark's JSON format.
        progress: Progress marker for each incremental writer. It is committed atomically with the
            data, so the two stay consistent after an interruption.
    """

    number: int = 0
    folders: Sequence[str] = ()
    schema: Mapping | None = None
    progress: Mapping[str, int] = field(default_factory=dict)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has concurrently published to the same location."""


class VersionStore:
    """Manages the published versions at one location, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def current(self) -> Version:
        """Return the latest version, or version 0 if there is none."""
        sorted_manifests = self._files.globStatus(self._path("_versions/*.json"))
        if not sorted_manifests:
            return Version()
        with closing(self._files.open(sorted_manifests[-1].getPath())) as stream:
            return Version(**json.loads(stream.readAllBytes()))

    def published(self) -> Version:
        """Return the latest version, raising ``FileNotFoundError`` if there is none."""
        version = self.current()
        if version.number == 0:
            raise FileNotFoundError(f"Nothing has been written to {self.location}")
        return version

    def publish(self, version: Version) -> None:
        """Commit ``version``, raising :class:`ConcurrentWriteError` if its number already exists."""
        temp_path = self._path(f"_versions/{uuid.uuid4().hex}.draft")
        manifest_path = self._path(f"_versions/{version.number:012d}.json")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(version), indent=1).encode())
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise ConcurrentWriteError(
                f"{self.location} already has a version {version.number}"
            )

    def superseded(self) -> list[str]:
        """Return the URIs of data folders and partitions that the current version doesn't reference.

        A running job may still be writing or reading one, so allow a grace period before deletion.
        """
        referenced = set(self.current().folders)
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = []
        for folder in (f"data/{name}" for name in self.children("data")):
            candidates += (
                self.partitions_in(folder) if folder in referenced_parents else [folder]
            )
        return [self.uri(folder) for folder in candidates if folder not in referenced]

    def partitions_in(self, folder: str) -> list[str]:
        """List the ``name=value`` partitions in ``folder``, relative to the store location."""
        return [f"{folder}/{child}" for child in self.children(folder) if "=" in child]

    def new_folder(self, parent: str = "data") -> str:
        """Generate a unique output folder path, relative to the store location."""
        return f"{parent}/{uuid.uuid4().hex}"

    def absolute_location(self) -> str:
        """Return the fully qualified location, which resolves identically in every session."""
        return self._files.makeQualified(self._hadoop_path(self.location)).toString()

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
        entries = self._files.globStatus(self._path(f"{folder}/*"))
        return [entry.getPath().getName() for entry in entries]

    def uri(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def _path(self, folder: str):
        return self._hadoop_path(self.uri(folder))
