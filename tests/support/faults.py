"""Fault injection helpers that simulate a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from sponsorlens.sources.warehouse import Release, Warehouse

_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_writing(data_set: str) -> Iterator[None]:
    """Inject a failure just before the named dataset is written, and assert that the enclosed job fails."""
    original_new_folder = Release.new_folder

    def failing_new_folder(release, name, *args, **kwargs):
        if name == data_set:
            raise InterruptedError(_MESSAGE)
        return original_new_folder(release, name, *args, **kwargs)

    expected_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match=_MESSAGE
    )
    with patch.object(Release, "new_folder", failing_new_folder), expected_failure:
        yield


@contextmanager
def stopped_after_publishing() -> Iterator[None]:
    """Inject a failure between publishing a batch and Spark's checkpoint commit, and assert that the stream fails."""
    original_release = Warehouse.release

    @contextmanager
    def failing_release(warehouse):
        with original_release(warehouse) as pending_release:
            yield pending_release
        raise InterruptedError(_MESSAGE)

    with patch.object(Warehouse, "release", failing_release), pytest.raises(
        StreamingQueryException, match=_MESSAGE
    ):
        yield
