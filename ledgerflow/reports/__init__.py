"""Built-in reports on a snapshot folder. Each takes `(spark, snapshot)` and returns a DataFrame.

Reports that also write data take an `output` folder, which defaults to a new one in the shared folder.
`sql/<report>.sql` is a report's reference implementation in plain DuckDB SQL, used by the tests.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Load `<name>.sql` and expand its `{{other}}` includes, inlining full queries as subqueries."""
    folders = (SQL_FOLDER, SQL_FOLDER / "terms", *extra_folders)
    (path,) = {path for folder in folders for path in folder.glob(f"{name}.sql")}
    template = re.sub(r"(?m)^--.*\n", "", path.read_text(encoding="utf-8"))

    def expand_include(match: re.Match) -> str:
        included_sql = load_sql(match[1], extra_folders)
        return (
            f"({included_sql})"
            if included_sql.startswith(("SELECT", "WITH"))
            else included_sql
        )

    return re.sub(r"\{\{(\w+)\}\}", expand_include, template).strip()
