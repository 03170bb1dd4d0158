"""CLI entry point script for ``spark-submit``, which cannot run a package."""

from cabstar.cli import main

if __name__ == "__main__":
    main()
