"""Entry point for `python -m bidwright` and for `spark-submit`."""

from bidwright.cli import main

if __name__ == "__main__":
    main()
