"""Run a corpus job from the command line."""

from footcast.cli import get_module_jobs, main
from footcast.llm import queries

if __name__ == "__main__":
    main(offered=get_module_jobs(queries))
