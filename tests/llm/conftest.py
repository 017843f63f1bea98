from __future__ import annotations

import io
import re

import pytest
from pyspark import cloudpickle


class SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, value):
        module = getattr(value, "__module__", None) or ""
        assert not re.match(
            r"parcelflow\.(?!llm)", module
        ), f"{value} would not reach an executor"
        return super().reducer_override(value)


@pytest.fixture(autouse=True)
def tasks_do_not_need_the_package(monkeypatch):
    """Fail if a pickled task references parcelflow modules outside `parcelflow.llm`.

    Local workers can import the whole package, but cluster executors may not have it installed.
    """

    def dumps(value, protocol=None):
        buffer = io.BytesIO()
        SelfContainedPickler(buffer, protocol).dump(value)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", dumps)
