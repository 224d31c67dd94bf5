"""Entry point for ``python -m loadstone`` and for ``spark-submit``."""

from loadstone.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
