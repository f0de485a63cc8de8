"""Entry point for ``python -m orthoweave`` and for ``spark-submit``."""

from orthoweave.cli import main

if __name__ == "__main__":
    main()
