"""Run one job from the command line; see ``python -m wakeline --help``."""

from wakeline.jobs import run_cli

if __name__ == "__main__":
    run_cli()
