"""Lease-based directory locking between independent jobs, implemented by renaming a marker file."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta
from threading import Event, Thread

from py4j.protocol import Py4JJavaError

from flightops.sources.storage import StoragePath

LEASE_DURATION = timedelta(minutes=1)
_POLL_INTERVAL_SECONDS = 0.2


def _new_marker_path(folder: StoragePath, expires_at: float) -> StoragePath:
    return folder / f"until-{expires_at:.1f}-{uuid.uuid4().hex}"


def _try_rename(path: StoragePath, target: StoragePath) -> bool:
    """Try to rename ``path`` and return whether it succeeded. If several jobs race on one path, only one succeeds."""
    with suppress(OSError, Py4JJavaError):
        path.move_to(target)
        return True
    return False


def _acquire(folder: StoragePath, ttl_seconds: float) -> StoragePath:
    if not folder.exists():
        temp_dir = folder.beside(f"_{uuid.uuid4().hex}")
        _new_marker_path(temp_dir, 0).create_text("")
        _try_rename(temp_dir, folder)
    while True:
        new_marker = _new_marker_path(folder, time.time() + ttl_seconds)
        expired = (
            marker
            for marker in folder.glob("until-*")
            if float(marker.name.split("-")[1]) < time.time()
        )
        if any(_try_rename(marker, new_marker) for marker in expired):
            return new_marker
        time.sleep(_POLL_INTERVAL_SECONDS)


@contextmanager
def lease(folder: StoragePath, length: timedelta = LEASE_DURATION) -> Iterator[None]:
    """Block until the lease on ``folder`` is acquired, then hold it for the duration of a ``with`` block.

    A heartbeat thread renews the lease, so it only expires if the job is killed, at most ``length`` later.
    """
    ttl_seconds = length.total_seconds()
    stop_event = Event()

    def renew_until_stopped(marker: StoragePath) -> None:
        while not stop_event.wait(ttl_seconds / 3):
            renewed_marker = _new_marker_path(folder, time.time() + ttl_seconds)
            marker = renewed_marker if _try_rename(marker, renewed_marker) else marker
        _try_rename(marker, _new_marker_path(folder, 0))

    heartbeat_thread = Thread(
        target=renew_until_stopped, args=[_acquire(folder, ttl_seconds)], daemon=True
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
