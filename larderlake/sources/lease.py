"""A file-based lease that allows one writer at a time among jobs sharing a folder."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from larderlake.sources.files import Folder

LEASE_SECONDS = 120

_LEASE_FILE_NAME = "lease"
_lease_holders: dict[str, int] = {}


class WriterConflict(RuntimeError):
    """Raised when another job or thread is writing to the same table."""


@contextmanager
def lease(folder: Folder) -> Iterator[None]:
    """Acquire the folder's lease for this block, or fail immediately. Reentrant within a thread.

    The lease is a file renewed by a heartbeat, so it expires automatically if the job is killed.
    """
    thread_id = threading.get_ident()
    if _lease_holders.get(folder.path) == thread_id:
        yield
        return
    if _lease_holders.setdefault(folder.path, thread_id) != thread_id:
        raise WriterConflict(f"another thread holds the lease in {folder.path}")
    try:
        with _hold_lease_file(folder):
            yield
    finally:
        del _lease_holders[folder.path]


@contextmanager
def _hold_lease_file(folder: Folder) -> Iterator[None]:
    lease_exists = folder.exists(_LEASE_FILE_NAME)
    if lease_exists and time.time() - folder.modified(_LEASE_FILE_NAME) < LEASE_SECONDS:
        raise WriterConflict(
            f"another job holds the lease in {folder.path}; "
            f"if that job was killed, the lease ends within {LEASE_SECONDS} seconds"
        )
    folder.touch(_LEASE_FILE_NAME, may_exist=lease_exists)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 4):
            folder.touch(_LEASE_FILE_NAME, may_exist=True)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        folder.remove_own(_LEASE_FILE_NAME)
