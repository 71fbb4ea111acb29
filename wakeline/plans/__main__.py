"""Run one query from the command line; see ``python -m wakeline.plans --help``."""

from wakeline.plans.catalog import main

if __name__ == "__main__":
    main()
