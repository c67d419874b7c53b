"""CLI for the corpus jobs: ``python -m fitwright.llm <job> <tables> [options]``."""

from fitwright.cli import main
from fitwright.llm.frames import STORING_SETTINGS
from fitwright.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS}, settings=STORING_SETTINGS)
