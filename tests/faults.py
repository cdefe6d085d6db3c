"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from tillhouse.storage.folder import Folder

INJECTED_ERROR_MESSAGE = "made to fail"


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with ``column`` modified to fail any task that evaluates it."""
    return df.withColumn(column, coalesce(raise_error(INJECTED_ERROR_MESSAGE), column))


@contextmanager
def stopped_before_recording(folder_name: str) -> Iterator[None]:
    """Inject a failure before any record write under ``folder_name`` and assert it is raised."""
    write_record = Folder.write_record

    def write_or_fail(folder: Folder, name: str, content: dict) -> None:
        if folder_name in folder.path.split("/"):
            raise OSError(INJECTED_ERROR_MESSAGE)
        write_record(folder, name, content)

    with patch.object(Folder, "write_record", write_or_fail), pytest.raises(
        Exception, match=INJECTED_ERROR_MESSAGE
    ):
        yield
