"""Entry point for ``python -m txrisk`` and ``spark-submit``."""

from txrisk.cli import main

if __name__ == "__main__":
    main()
