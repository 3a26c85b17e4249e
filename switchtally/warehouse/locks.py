"""Read-write lock for synchronizing threads within one application."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager


class ReadWriteLock:
    """A lock that allows multiple concurrent readers or a single writer.

    A waiting writer takes priority over new readers for up to ``reader_timeout`` seconds, so that
    one slow reader does not block all others. The read lock is reentrant, but cannot be upgraded
    to a write lock.
    """

    def __init__(self, reader_timeout: float = 30) -> None:
        self._patience = reader_timeout
        self._changed = threading.Condition()
        self._readers: list[int] = []
        self._waiting_writers = 0

    @contextmanager
    def shared(self) -> Iterator[None]:
        thread_id = threading.get_ident()
        with self._changed:
            self._changed.wait_for(
                lambda: thread_id in self._readers or not self._waiting_writers,
                self._patience,
            )
            self._readers.append(thread_id)
        try:
            yield
        finally:
            with self._changed:
                self._readers.remove(thread_id)
                self._changed.notify_all()

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        with self._changed:
            if threading.get_ident() in self._readers:
                raise RuntimeError(
                    "cannot replace partitions from inside a reading block"
                )
            self._waiting_writers += 1
            try:
                self._changed.wait_for(lambda: not self._readers)
                yield
            finally:
                self._waiting_writers -= 1
                self._changed.notify_all()
