"""Fault injection that interrupts a job after it writes data but before it commits."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from skyledger.sources.storage import Folder


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before commit ``number`` (1-based) and assert that the block raises."""
    original_create_text = Folder.create_text
    commit_counter = itertools.count(1)

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) >= number:
            raise InterruptedError("stopped for the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_text", create_text_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
