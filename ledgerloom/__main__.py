"""Entry point for ``python -m ledgerloom`` and spark-submit."""

from ledgerloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
