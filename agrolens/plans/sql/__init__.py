"""DuckDB SQL that states what each query returns, for testing the Spark jobs against an independent engine.

Each ``<query>.sql`` file is a complete statement over the raw tables registered as views under their
names. Shared cleaning steps live in ``clean_*.sql`` files holding CTE definitions; a query file refers
to them with a ``-- uses: name, name`` first line and they are prepended as a WITH clause.
"""

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def compose(name: str) -> str:
    body = _text(f"{name}.sql")
    first = body.splitlines()[0] if body else ""
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = ",\n".join(_text(f"{p}.sql").strip().rstrip(",") for p in parts)
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def sql_statements() -> dict:
    out = {}
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(".sql") and not name.startswith("clean_"):
            out[name[:-4]] = compose(name[:-4])
    return out
