"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from chalkline.sources.folders import Folder


@contextmanager
def stopped_at_load(number: int, marked: bool) -> Iterator[None]:
    """Inject and expect a failure in load ``number``, just after its completion marker is written if ``marked``, else just before."""
    original_touch = Folder.touch
    load_counter = count(1)

    def failing_touch(folder: Folder, marker: str) -> None:
        current_load = next(load_counter)
        if current_load < number or (current_load == number and marked):
            original_touch(folder, marker)
        if current_load >= number:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "touch", failing_touch)
        yield
