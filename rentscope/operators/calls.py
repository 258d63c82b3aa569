"""Asking an outside service from Spark tasks, within a set rate."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class CallLimits:
    """How a service may be asked.

    ``per_second`` holds for all tasks together (None: no limit): each of the ``tasks``
    has its own moment in every interval, by the clock that the executors share. A task
    has up to ``at_once`` calls under way. A failed call is repeated ``retries`` times,
    first after ``wait`` seconds, then after twice as long each time. After
    ``give_up_after`` failed calls in a row (None: never) a task asks no more.
    """

    per_second: float | None = None
    tasks: int = 8
    at_once: int = 1
    retries: int = 0
    wait: float = 1.0
    give_up_after: int | None = None


class Caller:
    """One task's calls of ``ask`` under ``limits``."""

    def __init__(self, ask: Callable[..., Any], limits: CallLimits, task: int) -> None:
        self.ask, self.limits = ask, limits
        self.interval = limits.tasks / limits.per_second if limits.per_second else 0.0
        self.phase = task % limits.tasks / limits.tasks
        self.turn = -1
        self.failures = 0
        self.turns, self.counts = threading.Lock(), threading.Lock()

    def given_up(self) -> bool:
        return self.limits.give_up_after is not None and self.failures >= self.limits.give_up_after

    def wait_turn(self) -> None:
        if not self.interval:
            return
        with self.turns:
            self.turn = max(self.turn + 1, math.ceil(time.time() / self.interval - self.phase))
            time.sleep(max(0.0, (self.turn + self.phase) * self.interval - time.time()))

    def call(self, item: tuple) -> tuple[tuple, Any, Exception | None] | None:
        """(item, answer, None), or the last exception in place of the answer. None if the
        item was never asked for, as the task had given up."""
        error = None
        for attempt in range(self.limits.retries + 1):
            if attempt:
                time.sleep(self.limits.wait * 2 ** (attempt - 1))
            if not self.given_up():
                self.wait_turn()
            if self.given_up():
                break
            try:
                answer = self.ask(*item)
            except Exception as failure:
                error = failure
                with self.counts:
                    self.failures += 1
            else:
                with self.counts:
                    self.failures = 0
                return item, answer, None
        return (item, None, error) if error else None

    def call_all(self, items: Iterable[tuple]) -> Iterator[tuple[tuple, Any, Exception | None]]:
        """The outcome of every item that was asked for, in order."""
        with ThreadPoolExecutor(self.limits.at_once) as pool:
            yield from filter(None, pool.map(self.call, items))
