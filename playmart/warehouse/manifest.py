"""The JSON manifest that lists each table's data directories for one warehouse version."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from playmart.schema import Table


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has already changed the same table."""


@dataclass
class Part:
    """A data directory holding one table partition (``section``), or rows from any partition if that is None.

    Readers skip rows in ``dropped`` partitions. The path is relative to the warehouse root, unless the
    directory is external (``adopted``).
    """

    path: str
    section: str | None = None
    dropped: list[str] = field(default_factory=list)
    adopted: bool = False


@dataclass
class StoredTable:
    """A table's schema, constraints and data directories.

    The number of ``buckets`` is fixed by the first write. ``last_id`` is the maximum numeric key so far, if known.
    """

    columns: dict[str, str]
    key: list[str]
    required: list[str]
    parts: list[Part] = field(default_factory=list)
    buckets: int | None = None
    last_id: int | None = None

    @classmethod
    def of(cls, table: Table, *parts: Part) -> "StoredTable":
        return cls(
            dict(table.columns), list(table.key), list(table.required), list(parts)
        )

    def add(self, parts: list[Part], last_id: int | None) -> None:
        if self.last_id is not None and last_id is not None:
            self.last_id = max(self.last_id, last_id)
        elif self.last_id is None and not self.parts:
            self.last_id = last_id
        self.parts.extend(parts)


def _get_keyless_appends(before: StoredTable | None, after: Any) -> list[Part] | None:
    """Return the parts added by an append-only change to a keyless table (which cannot conflict), else None."""
    if not isinstance(after, StoredTable) or after.key:
        return None
    old_parts = before.parts if before else []
    return (
        after.parts[len(old_parts) :]
        if after.parts[: len(old_parts)] == old_parts
        else None
    )


def _merge_changes(
    base: Mapping[str, Any], ours: Mapping[str, Any], theirs: Mapping[str, Any]
) -> dict[str, Any]:
    merged = dict(theirs)
    for name in {**base, **ours}:
        before, after = base.get(name), ours.get(name)
        if after == before:
            continue
        if theirs.get(name) == before:
            merged[name] = after
        elif (
            name in theirs
            and (appended := _get_keyless_appends(before, after)) is not None
        ):
            merged[name] = replace(theirs[name], parts=[*theirs[name].parts, *appended])
        else:
            raise WriteConflict(f"Another writer has changed {name}")
    return {name: value for name, value in merged.items() if value is not None}


@dataclass
class Manifest:
    """Metadata for one warehouse version. Loads and streams track their progress in ``notes``."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        data = json.loads(text)
        for name, table in data["tables"].items():
            data["tables"][name] = StoredTable(
                **table | {"parts": [Part(**part) for part in table["parts"]]}
            )
        return cls(**data)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def successor(self, base: "Manifest", updated: "Manifest") -> "Manifest":
        """Return the next version, merging in the changes from a possibly older ``base`` to ``updated``."""
        tables = _merge_changes(base.tables, updated.tables, self.tables)
        return Manifest(
            self.version + 1,
            tables,
            _merge_changes(base.notes, updated.notes, self.notes),
        )
