"""DuckDB SQL stating what some jobs return: the ``<job>.sql`` files in this folder.

The SQL reads the delivered tables registered as views under their names
(``appointments``, ``admissions``, ...). Tests run it next to the Spark job and
compare results; it is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    out = {}
    for item in resources.files("careflow.plans").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
