"""Command-line interface: ``python -m hubscape.llm JOB DATA_DIR [options]``."""

from hubscape.catalog import get_module_jobs
from hubscape.cli import main
from hubscape.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
