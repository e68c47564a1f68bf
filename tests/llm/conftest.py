from types import ModuleType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def executors_without_the_library(monkeypatch: pytest.MonkeyPatch) -> None:
    """Refuse to send tasks any code that they would have to import from the library. Local workers could."""
    reduce = cloudpickle.Pickler.reducer_override

    def checked(pickler: cloudpickle.Pickler, value: object) -> object:
        home = (
            value.__name__
            if isinstance(value, ModuleType)
            else str(getattr(value, "__module__", ""))
        )
        assert not home.startswith("candleworks") or home.startswith(
            "candleworks.llm"
        ), f"a task needs {home}"
        return reduce(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked)
