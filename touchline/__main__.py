"""Command-line entry point: `python -m touchline --help`."""

from touchline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
