"""List the corpus reports, or run one of them."""

from __future__ import annotations

from collections.abc import Sequence

from starloom.cli import run_job
from starloom.llm import jobs

_JOBS = (
    jobs.languages,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.token_counts,
    jobs.piece_encodings,
    jobs.packed_pieces,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_job("python -m starloom.llm", {job.__name__: job for job in _JOBS}, argv)


if __name__ == "__main__":
    main()
