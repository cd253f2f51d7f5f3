"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements run over the landed tables registered as views under their
own names. They are written independently of the Spark jobs (acceptance,
for instance, is a GROUP BY over unnested bars rather than per-document
array functions) and serve as tests of them. A line ``-- @bars`` is
replaced by the shared document and bar CTEs in ``bars_prelude.sql``;
earlier CTEs named like a landed table narrow what the prelude reads.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference statement for job ``name``.

    A line ``-- @bars`` expands to the shared CTEs over ``quote_docs`` and
    ``split_events``; ``-- @bars <docs> <events>`` reads two earlier CTEs
    instead.
    """
    lines = (HERE / f"{name}.sql").read_text().splitlines()
    prelude = (HERE / "bars_prelude.sql").read_text().rstrip()
    out = []
    for line in lines:
        if line.startswith("-- @bars"):
            names = line.split()[2:] or ["quote_docs", "split_events"]
            out.append(prelude.replace("__QUOTE_DOCS__", names[0])
                       .replace("__SPLIT_EVENTS__", names[1]))
        else:
            out.append(line)
    return "\n".join(out) + "\n"


# Jobs whose rows equal another job's rows.
SAME_ROWS = {
    "unpivot_split_matrix": "combined_splits",
}


def statement_for(job: str) -> str:
    """The reference statement whose rows the job ``job`` returns."""
    return reference_sql(SAME_ROWS.get(job, job))


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    own = {p.stem for p in HERE.glob("*.sql") if p.stem not in ("bars_prelude",
                                                                "combined_splits")}
    return sorted(own | set(SAME_ROWS))
