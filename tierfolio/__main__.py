"""CLI entry point. Run with `python -m tierfolio` or pass this file to `spark-submit`."""

from tierfolio.cli import main

if __name__ == "__main__":
    main()
