"""Fault injection that fails a job at the publish step, after its files have been written."""

from contextlib import contextmanager
from itertools import count

import pytest

from shopmart.sources.warehouse import Warehouse


@contextmanager
def stopped_at_release(number: int, published: bool = False):
    """Fail the enclosed job just before its n-th publish, or just after it if `published` is true."""
    original_publish = Warehouse.publish
    call_counter = count(1)

    def failing_publish(warehouse, **progress):
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_publish(warehouse, **progress)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
