"""CLI subcommands. Each module registers its commands and their options in ``add_commands``."""
