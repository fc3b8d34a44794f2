"""Reference SQL for the exactly stated jobs, one ``.sql`` file per job name in ``sql/``.

Each statement runs on DuckDB over the workload tables registered as views
under their own names (``txn_train``, ``txn_test``, ``identity_sessions``,
``score_payloads``, ``txn_csv_lines``) and returns the same rows as the Spark
job of that name. The tests use them as an independent second implementation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("riskflow.plans").joinpath("sql")
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
