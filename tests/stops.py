"""Inject failures at selected commits to test that a rerun recovers from partial state."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from aerolag.storage.files import HadoopFileSystem

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


class CommitFaultInjector:
    """Injects failures into the ``HadoopFileSystem`` methods that commit or publish data."""

    def __init__(self):
        self._commits_first: dict[str, bool] = {}

    def before_commit(self, directory: str) -> AbstractContextManager[None]:
        """Inject and expect a failure just before the block's first commit under ``directory``."""
        return self._stopping(directory, commits_first=False)

    def after_commit(self, directory: str) -> AbstractContextManager[None]:
        """Inject and expect a failure just after the block's first commit under ``directory``."""
        return self._stopping(directory, commits_first=True)

    def guarding(
        self, write: Callable[[HadoopFileSystem, str, str], None]
    ) -> Callable[..., None]:
        """Wrap ``write`` to raise before or after writing if a failure is pending for the path."""

        def wrapper(fs: HadoopFileSystem, path: str, contents: str) -> None:
            directory = next(
                (d for d in list(self._commits_first) if path.startswith(f"{d}/")), None
            )
            if directory is None or self._commits_first.pop(directory):
                write(fs, path, contents)
            if directory is not None:
                raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

        return wrapper

    @contextmanager
    def _stopping(self, directory: str, commits_first: bool) -> Iterator[None]:
        self._commits_first[directory] = commits_first
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield
