"""DuckDB SQL that states what the warehouse queries return, for testing them.

Each query's SQL lives in ``sql/<query>.sql``. Sales queries share ``sql/staged_sales.sql``
(staged, silver and mark-split rows of ``car_sales_feed``), and the star reports also share
``sql/star_dimensions.sql`` (first-load dimensions and fact). A query body either continues the
shared ``WITH`` list (starting with a comma) or is a plain ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

_STAR_QUERIES = {"fact_sales_build", "star_revenue_by_category_branch", "fact_key_coverage"}
_RETAIL_PREFIX = "retail_lines"


def _read(name: str) -> str:
    return resources.files("tessera.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Queries that have SQL."""
    files = resources.files("tessera.plans").joinpath("sql").iterdir()
    shared = {"staged_sales", "star_dimensions", _RETAIL_PREFIX}
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] not in shared)


def compose(body: str, star: bool = False) -> str:
    """A query body with the shared parts it builds on in front."""
    if body.lstrip().startswith("-- retail"):
        return _read(_RETAIL_PREFIX) + "\n" + body
    parts = [_read("staged_sales")]
    if star:
        parts.append(_read("star_dimensions"))
    parts.append(body)
    return "\n".join(parts)


def query_sql(name: str) -> str:
    """The full SQL of query ``name``, shared parts included."""
    return compose(_read(name), name in _STAR_QUERIES)
