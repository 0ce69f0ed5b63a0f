"""The command line of the corpus jobs: ``python -m packcast.llm <job> <data_dir> [options]``."""

from packcast.cli import main
from packcast.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
