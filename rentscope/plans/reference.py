"""Reference SQL for the jobs, written for DuckDB over the input tables
registered as views under their own names. Each query is stated directly
from its definition (brute-force nearest centre, plain regular expressions)
so that it can check the Spark jobs independently."""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = {
    "long_term_rows": "_long_term_rows",
    "short_term_rows": "_short_term_rows",
    "compared": "_compared",
    "reply_cache": "_reply_cache",
    "payloads": "_payloads",
}


def _read(name: str) -> str:
    return resources.files("rentscope.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference query for job ``name``, with shared steps filled in."""
    body = _read(name)
    for key, fragment in _FRAGMENTS.items():
        marker = "{" + key + "}"
        if marker in body:
            body = body.replace(marker, _strip_comments(_read(fragment)).strip())
    # Listing rows read by the shared steps: the table itself, or the
    # copy-free view a query defines first.
    source = "stay_once" if "stay_once AS" in body else "stay_listings"
    return body.replace("{listing_source}", source)


def available() -> list[str]:
    files = resources.files("rentscope.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))
