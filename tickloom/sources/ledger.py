"""Job progress state, persisted alongside the job's output."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from tickloom.sources.folders import Folder


@dataclass(frozen=True)
class JsonStateStore:
    """Single-writer store for one small JSON value. Each update is staged as a new file and renamed into place."""

    folder: Folder

    def read(self, default: Any = None) -> Any:
        entries = self.folder.names("entry-")
        return (
            json.loads((self.folder / entries[-1]).read_text()) if entries else default
        )

    def write(self, value: Any) -> None:
        entries = self.folder.names("entry-")
        next_version = int(entries[-1].removeprefix("entry-")) + 1 if entries else 0
        staging_file = self.folder / f"_staging-{uuid.uuid4().hex}"
        staging_file.write_text(json.dumps(value))
        staging_file.rename(self.folder / f"entry-{next_version:012d}")

    def settle(self, initializer: Callable[[], Any]) -> Any:
        """Return the stored value. If there is none, call `initializer` and persist its result for later runs."""
        if not self.folder.names("entry-"):
            self.write(initializer())
        return self.read()
