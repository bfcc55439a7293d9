"""The command line: `python -m routeledger.llm JOB --data-dir FOLDER [options]`."""

from routeledger.cli import main
from routeledger.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS, program="routeledger.llm"))
