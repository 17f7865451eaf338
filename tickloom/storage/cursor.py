"""Incremental, exactly-once consumption of a table's committed changes in size-bounded batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame

from tickloom.sources.files import BATCH_BYTES
from tickloom.storage.filesystem import FileSystem
from tickloom.storage.manifest import ConflictError, Manifest, Manifests
from tickloom.storage.table import Load, Table

Handler = Callable[[DataFrame, Load], object]


class Cursor:
    """Tracks how much of a source table the tables under ``root`` have consumed.

    The cursor's own manifests store the source version reached and the folders up to that version
    that are still pending. They are written before each batch, so a retry receives the same rows
    with the same :class:`Load`. A source table retains all data its cursors have not delivered.
    """

    def __init__(self, fs: FileSystem, root: str):
        self._path = fs.qualified(f"{root}/cursor")
        self._log = Manifests(fs, self._path)

    def exists(self) -> bool:
        """Return whether a full build or an incremental run has initialized this cursor."""
        return self._log.latest().version > 0

    def advance(
        self,
        table: Table,
        on_insert: Handler,
        on_retract: Handler,
        batch_bytes: int = BATCH_BYTES,
    ) -> None:
        """Deliver all pending changes from ``table``. A new cursor starts from its current rows."""
        table.add_follower(self._path)
        state = self._log.latest()
        if not state.version:
            latest = table.manifests.latest()
            state = self._record(
                state, inserted=latest.folders, loads={table.name: latest.version}
            )
        if table.name not in state.loads:
            raise ConflictError(
                f"{self._path} has rows from another source, or a failed build"
            )

        state = self._deliver(state, table, on_insert, on_retract, batch_bytes)
        if changes := table.changes_since(state.loads[table.name]):
            state = self._record(
                state,
                inserted=[folder for change in changes for folder in change.inserted],
                retracted=[folder for change in changes for folder in change.retracted],
                loads={table.name: changes[-1].version},
            )
            self._deliver(state, table, on_insert, on_retract, batch_bytes)

    @contextmanager
    def reset(self, source: Table | DataFrame) -> Iterator[DataFrame]:
        """Yield all rows of ``source`` for a full build, then move the cursor past that snapshot.

        The cursor cannot advance until the build succeeds, or after a build from plain files.
        """
        if isinstance(source, DataFrame):
            self._record(self._log.latest(), inserted=[], retracted=[], loads={})
            yield source
            return
        source.add_follower(self._path)
        current = source.manifests.latest()
        state = self._record(
            self._log.latest(), inserted=current.folders, retracted=[], loads={}
        )
        yield source.scan(current.folders)
        self._record(state, inserted=[], loads={source.name: current.version})

    def _deliver(
        self,
        state: Manifest,
        table: Table,
        on_insert: Handler,
        on_retract: Handler,
        batch_bytes: int,
    ) -> Manifest:
        for change_type, handler in (
            ("inserted", on_insert),
            ("retracted", on_retract),
        ):
            while pending := getattr(state, change_type):
                count, num_bytes = 0, 0
                while count < len(pending) and num_bytes < batch_bytes:
                    count, num_bytes = count + 1, num_bytes + table.files.size(
                        pending[count]
                    )
                handler(table.scan(pending[:count]), Load("cursor", state.version))
                state = self._record(state, **{change_type: pending[count:]})
        return state

    def _record(self, state: Manifest, **updates: object) -> Manifest:
        next_state = replace(state, version=state.version + 1, **updates)
        if not self._log.publish(next_state):
            raise ConflictError(f"another job is building or following at {self._path}")
        self._log.expire(next_state.version)
        return next_state
