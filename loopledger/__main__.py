"""Entry point for ``python -m loopledger`` and for ``spark-submit``."""

from loopledger.cli import main

if __name__ == "__main__":
    main()
