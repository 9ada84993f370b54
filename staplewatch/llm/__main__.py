"""Run a corpus job from the command line: ``python -m staplewatch.llm JOB DATA``."""

import sys

from staplewatch import cli
from staplewatch.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs([jobs]).values()))
