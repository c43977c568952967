"""Reference implementations of the jobs as DuckDB SQL statements over the input tables.

Each statement is named after its job and stored in a `sql` directory next to it. It may use the shared
views in `sources/sql`, such as `valid_ticks`, and the macros below. The tests compare every job's
output with the result of its statement.
"""

import re
from pathlib import Path

from bidwright.functions.vectors import DIMENSIONS

_ROOT = Path(__file__).parent
_VIEWS = {path.stem: path for path in (_ROOT / "sources" / "sql").glob("*.sql")}
_STATEMENTS = {
    path.stem: path for path in _ROOT.glob("*/sql/*.sql") if path.stem not in _VIEWS
}

_MACROS = {
    r"vector_sum\(([\w.]+)\)": "["
    + ", ".join(rf"sum(\1[{i}])" for i in range(1, DIMENSIONS + 1))
    + "]",
    r"vector_mean\(([\w.]+)\)": "["
    + ", ".join(rf"avg(\1[{i}])" for i in range(1, DIMENSIONS + 1))
    + "]",
    r"cosine\(([\w.]+), ([\w.]+)\)": r"(list_dot_product(\1, \2) / nullif(norm(\1) * norm(\2), 0))",
    r"norm\(([\w.]+)\)": r"sqrt(list_dot_product(\1, \1))",
    r"batch_end\(([\w.]+), (\d+)\)": r"(time_bucket(INTERVAL \2 SECOND, \1) + INTERVAL \2 SECOND)",
    r"nearest_time\(([\w.]+), (\d+)\)": r"time_bucket(INTERVAL \2 SECOND, \1 + to_seconds(\2 // 2))",
    r"parse_time\(([\w.]+)\)": (
        r"if(regexp_full_match(\1, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')"
        r" AND \1 >= '0001', try_cast(\1 AS TIMESTAMP), NULL)"
    ),
    r"parse_number\(([\w.\[\]]+)\)": (
        r"if(regexp_full_match(\1, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(try_cast(\1 AS DOUBLE)),"
        r" try_cast(\1 AS DOUBLE), NULL)"
    ),
}


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(_STATEMENTS)


def load_statement(job_name: str) -> str:
    """Load a job's reference SQL as a self-contained statement."""
    return expand_query(_STATEMENTS[job_name].read_text())


def expand_query(query: str) -> str:
    """Prepend the shared views that `query` references as CTEs and expand all macros."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _VIEWS and name not in ctes:
                view_sql = _VIEWS[name].read_text()
                collect_ctes(view_sql)
                ctes[name] = f"{name} AS MATERIALIZED (\n{view_sql})"

    collect_ctes(query)
    cte_sql = ",\n".join(ctes.values())
    expanded_query = (
        f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if cte_sql else query
    )
    for pattern, replacement in _MACROS.items():
        expanded_query = re.sub(pattern, replacement, expanded_query)
    return expanded_query
