"""Run one text job from the command line: ``python -m curvewatch.llm run JOB --input FOLDER --output FOLDER``."""

import sys

from curvewatch.cli import main
from curvewatch.jobs import discover_jobs
from curvewatch.llm import queries

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(queries)))
