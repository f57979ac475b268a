"""CLI entry point; also works with `spark-submit`."""

from gridtally.cli import main

if __name__ == "__main__":
    main()
