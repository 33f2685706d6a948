"""End-to-end jobs over the shop's tables.

Each ``run_*`` function takes a session and the folder holding the tables and
returns the job's result as a lazy DataFrame.  Where a job's result can also
be stated in plain SQL, the statement sits beside the module as
``<name>.sql`` (DuckDB dialect, tables registered under their own names) and
the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, by file name without ``.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
