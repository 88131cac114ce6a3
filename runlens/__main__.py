"""CLI entry point. Run with ``python -m runlens`` or pass this file to spark-submit."""

from runlens.cli.commands import main

if __name__ == "__main__":
    main()
