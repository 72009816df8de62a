"""CLI entry point for `python -m footlights` and spark-submit."""

from footlights.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
