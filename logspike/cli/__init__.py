"""Command-line interface with one subcommand per standalone job."""

from collections.abc import Sequence

from logspike.cli.arguments import parse_arguments
from logspike.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = parse_arguments(argv)
    args.command(
        build_session(f"logspike {args.command.__name__}", dict(args.conf)), args
    )
