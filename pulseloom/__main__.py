"""Run a job from the command line; see ``python -m pulseloom --help``."""

from pulseloom.cli import main

main()
