"""Fault injection helpers for simulating job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType
from unittest.mock import patch


class Stopped(Exception):
    """Simulated failure partway through a job."""


@contextmanager
def stop_at_write(module: ModuleType, folder_ending: str) -> Iterator[None]:
    """Fail a module's Parquet writes to paths ending in `folder_ending`; others run normally."""
    original_write = module.write_parquet

    def write_or_fail(df, path, *args):
        if path.endswith(folder_ending):
            raise Stopped(path)
        return original_write(df, path, *args)

    with patch.object(module, "write_parquet", write_or_fail):
        yield
