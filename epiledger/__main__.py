"""Entry point for ``python -m epiledger`` and for spark-submit."""

from epiledger.cli import main

if __name__ == "__main__":
    main()
