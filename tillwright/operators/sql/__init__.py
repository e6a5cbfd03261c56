"""Plain-SQL statements of the models, one ``<model>.sql`` file each.

Each file states in plain SQL (DuckDB dialect) what its model returns,
reading the raw source tables by their names.  The test suite runs a file
in DuckDB over the same Parquet tables and compares the rows with the
Spark model, so a file is a second, independent statement of the model's
meaning rather than code the library executes.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Model name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
