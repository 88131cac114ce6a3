"""Command-line interface with one subcommand per job and one for running reports."""
