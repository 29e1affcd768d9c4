"""The jobs a data team runs, each a function of ``(spark, root)``.

Beside some jobs lies a ``<job>.sql`` file: the same result stated in plain
SQL over the input tables (DuckDB dialect), used by the tests as an
independent statement of what the job returns with its default settings.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result, as one self-contained query.

    A leading ``-- uses: a, b`` line names other jobs' statements that this
    one reads as if they were tables; they are prepended as common table
    expressions.
    """
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    uses: list[str] = []
    body = []
    for line in lines:
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not (line.startswith("--") and not body):
            body.append(line)
    text = "\n".join(body).strip().rstrip(";")
    if not uses:
        return text
    ctes = ", ".join(f"{u} AS ({result_sql(u)})" for u in uses)
    if text[:4].upper() == "WITH":
        return f"WITH {ctes}, {text[4:].lstrip()}"
    return f"WITH {ctes} {text}"


def result_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
