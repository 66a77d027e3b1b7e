"""The JSON manifest that lists each table's Parquet folders for one version of a store."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from reelhouse.sources.buckets import BucketSpec


@dataclass(frozen=True)
class Folder:
    """One of a table's data folders. `path` is relative to the store root, or a full URI for external data.

    In a bucketed table, only the files of the listed `buckets` are active; the others have been rewritten elsewhere.
    """

    path: str
    buckets: Sequence[int] | None = None


@dataclass(frozen=True)
class TableFiles:
    """A table's column types, data folders and optional bucket spec."""

    types: Mapping[str, str]
    folders: Sequence[Folder] = ()
    buckets: BucketSpec | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    def folders_with(self, predicate: Callable[[int], bool]) -> list[Folder]:
        """Return a bucketed table's folders, pruned to the bucket IDs that satisfy `predicate`."""
        pruned = (
            Folder(folder.path, list(filter(predicate, folder.buckets)))
            for folder in self.folders
        )
        return [folder for folder in pruned if folder.buckets]


@dataclass(frozen=True)
class Manifest:
    """The tables of one version, each stream's last applied batch, and the streams' high-water marks (`marks`)."""

    tables: dict[str, TableFiles] = field(default_factory=dict)
    stream_batches: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def copy(self) -> Manifest:
        return Manifest(dict(self.tables), dict(self.stream_batches), dict(self.marks))

    def raise_mark(self, name: str, value: int | None) -> int | None:
        """Advance a high-water mark to `value`, never decreasing it, and return its current value."""
        if value is not None:
            self.marks[name] = max(self.marks.get(name, value), value)
        return self.marks.get(name)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        content = json.loads(text)
        if "marks" not in content:
            raise ValueError(
                "this store was written by Reelhouse 0.1; load its export into a new store"
            )
        tables = {
            name: TableFiles(
                table["types"],
                [Folder(**folder) for folder in table["folders"]],
                BucketSpec(**table["buckets"]) if table["buckets"] else None,
            )
            for name, table in content["tables"].items()
        }
        return cls(tables, content["stream_batches"], content["marks"])
