from contextlib import nullcontext

import pytest

from tests.llm.corpus import tiny_portions


@pytest.fixture(
    params=[nullcontext, tiny_portions], ids=["usual limits", "tiny limits"]
)
def any_limits(request):
    with request.param():
        yield
