"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def breaking_off(
    owner: type, methods: str, when: Callable[..., bool], *, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a call whose arguments satisfy ``when``.

    The enclosed block must raise the injected error. ``methods`` is a space-separated list of the
    methods of ``owner`` to patch.
    """

    def wrap_with_failure(original: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            if not when(*args):
                return original(self, *args, **kwargs)
            if after:
                original(self, *args, **kwargs)
            raise RuntimeError("broken off by the test")

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="broken off"
    ):
        for name in methods.split():
            patch.setattr(owner, name, wrap_with_failure(getattr(owner, name)))
        yield
