"""Atomic publishing through versioned release manifests.

Each write goes to a new subdirectory, called a part. Once all writes succeed, a release is committed as a small
numbered manifest listing the parts of each output. Readers use the latest manifest, so a failed job has no visible
effect and a successful job moves no data files. Old parts are retained so that in-flight reads can finish.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark.sql import SparkSession

from tablewise.session import unique_name
from tablewise.sources.paths import StoragePath

# Output name used for a directory that contains a single table.
DEFAULT_OUTPUT_NAME = "data"

_PART = "write"
# Threads within a job may publish to the same directory, but only one process may write to it at a time.
_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class OutputWrite:
    """A completed part that overwrites an output or appends to it (``extends``), with write metadata in ``about``."""

    part: str
    extends: bool = False
    about: Mapping[str, Any] = field(default_factory=dict)


class ReleaseLog:
    """The log of releases for one directory, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = StoragePath(spark, path)
        self.records = self.folder / "_releases"

    def record(self, release_no: int | None = None) -> dict[str, Any]:
        """Load a manifest (default: latest) with ``release_no``, ``notes`` and the last write of all ``outputs``."""
        file_names = (
            self.records.names()
            if release_no is None
            else [_release_file_name(release_no)]
        )
        if not file_names:
            return {"release_no": 0, "notes": {}, "outputs": {}}
        return json.loads((self.records / file_names[-1]).read_text())

    def paths(self, output: Mapping[str, Any]) -> list[str]:
        """Return the full part paths for an output entry in a manifest."""
        return [f"{self.folder}/{part}" for part in output["parts"]]

    def publish(
        self, writes: Mapping[str, OutputWrite], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Commit the writes atomically as a new release. Other outputs and notes carry over."""
        with _PUBLISH_LOCK:
            manifest = self.record()
            manifest["release_no"] += 1
            manifest["notes"] |= notes or {}
            for name, write in writes.items():
                old_parts = (
                    manifest["outputs"][name]["parts"]
                    if write.extends and name in manifest["outputs"]
                    else []
                )
                parts = [*old_parts, write.part]
                manifest["outputs"][name] = {
                    **write.about,
                    "release_no": manifest["release_no"],
                    "parts": parts,
                }
            (self.records / _release_file_name(manifest["release_no"])).create_text(
                json.dumps(manifest)
            )

    def restore(self, release_no: int) -> None:
        """Republish an earlier release's outputs and notes as a new release. Its parts must still exist."""
        with _PUBLISH_LOCK:
            latest_release_no = self.record()["release_no"]
            if not 0 < release_no <= latest_release_no:
                raise FileNotFoundError(f"{self.folder} has no release {release_no}.")
            manifest = self.record(release_no) | {"release_no": latest_release_no + 1}
            parts = [
                part
                for output in manifest["outputs"].values()
                for part in output["parts"]
            ]
            if missing_parts := [
                part for part in parts if not (self.folder / part).exists()
            ]:
                raise FileNotFoundError(
                    f"Release {release_no} of {self.folder} has lost the parts {missing_parts}."
                )
            (self.records / _release_file_name(latest_release_no + 1)).create_text(
                json.dumps(manifest)
            )

    def unused_parts(self) -> list[str]:
        """List superseded or unpublished parts. They are safe to delete while no job is using the directory."""
        outputs = self.record()["outputs"]
        stored = {
            f"{name}/{part}"
            for name in self.folder.names()
            for part in (self.folder / name).names()
        }
        unused = stored - {
            part for output in outputs.values() for part in output["parts"]
        }
        return [
            f"{self.folder}/{part}" for part in sorted(unused) if f"/{_PART}_" in part
        ]


def new_part_path(name: str) -> str:
    """Return a unique relative path for one write of the output ``name``."""
    return f"{name}/{unique_name(_PART)}"


def resolve_published_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Expand each published output path to its current part paths, leaving other paths unchanged."""

    def resolve_path(path: str) -> list[str]:
        storage_path = StoragePath(spark, path)
        for output_dir, output_name in (
            (path, DEFAULT_OUTPUT_NAME),
            (str(storage_path.parent), storage_path.name),
        ):
            release_log = ReleaseLog(spark, output_dir)
            if output := release_log.record()["outputs"].get(output_name):
                return release_log.paths(output)
        return [path]

    return [part for path in paths for part in resolve_path(path)]


def _release_file_name(release_no: int) -> str:
    return f"{release_no:012d}.json"
