"""Entry point for ``python -m packcast`` and ``spark-submit``."""

from packcast.cli import main

if __name__ == "__main__":
    main()
