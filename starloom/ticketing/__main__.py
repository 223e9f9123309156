"""List the ticketing jobs, or run one of them."""

from __future__ import annotations

from collections.abc import Sequence

from starloom.cli import run_job
from starloom.ticketing.jobs import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    run_job("python -m starloom.ticketing", discover_jobs(), argv)


if __name__ == "__main__":
    main()
