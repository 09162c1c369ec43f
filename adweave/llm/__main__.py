"""Run a training-data job: ``python -m adweave.llm <job> <input> [options]``."""

from adweave.cli import main
from adweave.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
