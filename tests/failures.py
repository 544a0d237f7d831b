"""Fault injection helpers that simulate job crashes and corrupt daily partitions."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count
from unittest.mock import patch

from tallyhouse.sources.manifest import ManifestTable
from tests.comparison import list_data_files


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch ``method`` to allow ``after`` calls and then raise :class:`SimulatedCrash`."""
    original = getattr(owner, method)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    with patch.object(owner, method, call_or_crash):
        yield


@contextmanager
def damaged(table: ManifestTable, before: date) -> Iterator[None]:
    """Temporarily corrupt partitions older than ``before`` so any job that reads them fails."""
    old_partitions = table.partitions(lambda partition: partition["dt"] < str(before))
    backups = {
        file: file.read_bytes()
        for partition in old_partitions
        for file in list_data_files(table.folder(partition))
    }
    try:
        for file in backups:
            file.write_text("damaged for the test")
        yield
    finally:
        for file, content in backups.items():
            file.write_bytes(content)
