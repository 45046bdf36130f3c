"""Entry point for ``python -m raidmeter`` and ``spark-submit``."""

from raidmeter.cli import main

if __name__ == "__main__":
    main()
