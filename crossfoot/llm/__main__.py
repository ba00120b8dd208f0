"""Run one corpus job from the command line."""

from crossfoot.catalog import discover_jobs
from crossfoot.cli import main
from crossfoot.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
