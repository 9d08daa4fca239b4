"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The tests compare each query with the statement of the same name. A file declares its dependencies
on a line that begins with ``-- uses:``. There, ``a as b`` makes the files listed after it read
``a`` wherever they reference ``b``, so that the same SQL can be reused with different inputs.
"""

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a statement with its dependencies inlined as CTEs. It expects views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(file_stem: str, alias: str) -> None:
        if alias in ctes:
            return
        sql = (
            resources.files(__name__)
            .joinpath(f"{file_stem}.sql")
            .read_text(encoding="utf-8")
        )
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for tokens in map(
                    str.split, line.removeprefix(_USES_DIRECTIVE).split(",")
                ):
                    add_cte(tokens[0], tokens[-1])
        ctes[alias] = sql

    add_cte(name, name)
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
