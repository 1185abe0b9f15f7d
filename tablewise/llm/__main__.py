"""Run one of the corpus reports from the command line."""

from tablewise.cli import main
from tablewise.llm import reports
from tablewise.plans.catalog import get_module_jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(reports))
