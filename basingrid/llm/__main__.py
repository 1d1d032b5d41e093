"""Command-line entry point: ``python -m basingrid.llm JOB DATA_DIR [options]``."""

from basingrid.cli import main
from basingrid.llm import jobs

if __name__ == "__main__":
    main(available={name: getattr(jobs, name) for name in jobs.__all__})
