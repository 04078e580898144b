"""Timing of a job's steps and reporting of how the job ended."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager


class JobSteps:
    """Times named steps and tells ``audit`` about them once, whether the job succeeds or fails.

    ``audit`` receives ``(steps, rows_count, error, failed_step)``; it may be None.
    """

    def __init__(self, audit: Callable | None = None):
        self.audit = audit
        self.done: list[tuple[str, float]] = []
        self.current: str | None = None
        self.rows_count: int | None = None

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Time one step; if it raises, it is the step that failed."""
        self.current, started = name, time.time()
        yield
        self.done.append((name, time.time() - started))
        self.current = None

    @contextmanager
    def reported(self) -> Iterator[None]:
        """Report the job's end.  A job's own error is always raised, logged or not."""
        try:
            yield
        except Exception as error:
            if self.audit is not None:
                try:
                    self.audit(self.done, None, error, self.current)
                except Exception as unlogged:
                    error.add_note(f"This failure could not be logged: {unlogged}")
            raise
        if self.audit is not None:
            self.audit(self.done, self.rows_count, None, None)
