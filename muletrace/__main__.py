"""Entry point for ``python -m muletrace`` and for ``spark-submit``."""

from muletrace.cli import main

if __name__ == "__main__":
    main()
