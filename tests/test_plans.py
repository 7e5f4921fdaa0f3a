"""Plan shape: no job pairs every row with every row."""

import importlib
import pkgutil

import pytest

import tessera.jobs

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _jobs():
    out = []
    for mod in pkgutil.iter_modules(tessera.jobs.__path__):
        module = importlib.import_module(f"tessera.jobs.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, id=fn.__name__))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_no_pairing_of_all_rows(spark, data_root, job, capsys):
    df = job(spark, f"{data_root}/sf0.001")
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    assert not any(b in plan for b in BANNED), plan
