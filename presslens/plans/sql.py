"""Load the DuckDB reference SQL that defines the named queries' expected results independently of Spark."""

import re
from pathlib import Path

PLANS_DIR = Path(__file__).parent


def load_sql(name: str, *more_folders: Path) -> str:
    """Read `<name>.sql`, recursively replacing each `{{other}}` with that file's SQL in parentheses.

    Statements reference input tables by name. To run an included statement on different rows,
    shadow the table with a common table expression of the same name.
    """
    (path,) = _find_sql_files(name, more_folders)
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql(match[1], *more_folders)})",
        template,
    )


def has_sql(name: str, *more_folders: Path) -> bool:
    """Return whether `<name>.sql` exists."""
    return bool(_find_sql_files(name, more_folders))


def _find_sql_files(name: str, more_folders: tuple[Path, ...]) -> list[Path]:
    return [
        path
        for folder in (PLANS_DIR, *more_folders)
        for path in folder.rglob(f"{name}.sql")
    ]
