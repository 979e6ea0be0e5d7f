"""Many jobs' results stated in DuckDB's SQL, to check the jobs against another engine on small data.

Each statement is a file ``sql/JOB.sql`` beside the job's code. It reads the tables of a data folder as views
of the same names, and the shared ``STEPS``, which are such files too.
"""

from pathlib import Path

# In the order in which they build on each other.
STEPS = """
    valid_json judged_runs judged_pages listings judged_details typed_rows snapshots activities nested_objects
    efforts daily_loads
""".split()

_PACKAGES = ("functions", "loading", "curation", "monitoring", "analysis")

_SQL_FILES = {
    path.stem: path
    for name in _PACKAGES
    for path in sorted(Path(__file__).parent.glob(f"{name}/sql/*.sql"))
}
JOBS_WITH_SQL = [name for name in _SQL_FILES if name not in STEPS]


def with_step_ctes(query: str) -> str:
    """One statement in which ``query`` can read the steps. DuckDB skips those that it does not use."""
    steps = ",\n".join(
        f"{step} AS NOT MATERIALIZED (\n{_SQL_FILES[step].read_text('utf-8')})"
        for step in STEPS
    )
    return f"WITH {steps}\nSELECT * FROM (\n{query})"


def build_job_sql(job: str) -> str:
    return with_step_ctes(_SQL_FILES[job].read_text("utf-8"))
