"""Load the reference SQL definitions that tests compare the Spark queries against.

Each package has one DuckDB statement per query in its ``sql`` directory. They are written to be
easy to verify on small data, not to scale. A ``$name`` placeholder expands to the named statement.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def find_definition_files(*roots: Path) -> dict[str, Path]:
    """Map names to the SQL files in this library and in packages under additional ``roots``."""
    return {
        file.stem: file
        for root in (_PACKAGE_DIR, *roots)
        for file in sorted(root.glob("*/sql/*.sql"))
    }


def build_sql_definition(name: str, *roots: Path) -> str:
    """Expand the definition of ``name`` into a self-contained statement over the landing tables."""
    template = Template(find_definition_files(*roots)[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: build_sql_definition(ref, *roots) for ref in template.get_identifiers()}
    )
