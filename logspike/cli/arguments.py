"""CLI option definitions and argument parsing."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import fields

from logspike.cli import commands
from logspike.operators.cooldown import COOLDOWN_SECONDS
from logspike.operators.report import LATEST_COLUMN_BY_MODE, REPORT_ROWS
from logspike.plans import named_queries
from logspike.rule import STANDARD_RULE, AlertRule
from logspike.sources.database import PASSWORD_ENV_VAR, USER_ENV_VAR
from logspike.streaming.report import REFRESH_SECONDS
from logspike.streaming.runner import TRIGGER_INTERVAL


def _required_option(metavar: str, text: str) -> dict:
    return {"required": True, "metavar": metavar, "help": text}


def _optional_option(metavar: str, text: str, value_type: type = str) -> dict:
    return {"type": value_type, "metavar": metavar, "help": text}


def _option_with_default(value: object, text: str) -> dict:
    return {"type": type(value), "default": value, "help": f"{text} (default: {value})"}


def _flag_option(text: str) -> dict:
    return {"action": "store_true", "help": text}


_OPTIONS = {
    "--logs": _required_option("PATTERN", "log files, such as '/logs/*.csv'"),
    "--topic": _required_option(
        "TOPIC", "kafka://host:port/name, or a folder standing in for it"
    ),
    "--baseline": _required_option("PATH", "the baseline's Parquet folder"),
    "--alerts": _required_option(
        "TABLE", "the alert table: a folder, or a name with --database"
    ),
    "--companies": _required_option(
        "TABLE", "the ticker list: Parquet, or a name with --database"
    ),
    "--table": _required_option("PATH", "the table's folder"),
    "--tables": _required_option("PATH", "the folder of input tables"),
    "--store": _required_option(
        "PATH", "the folder for the job's own tables and progress"
    ),
    "--levels": _required_option("PATH", "the table of each company's running level"),
    "--checkpoint": _required_option("PATH", "where the job saves its progress"),
    "--database": _optional_option(
        "URL", f"a JDBC URL; log in by ${USER_ENV_VAR}, ${PASSWORD_ENV_VAR}"
    ),
    "--health": _optional_option("PATH", "keep a table of the job's health there"),
    "--output": _optional_option(
        "PATH", "write the result there as Parquet instead of showing it"
    ),
    "--max-lead-seconds": _optional_option(
        "N", "drop lines dated this far past their arrival", int
    ),
    "--slide-seconds": _option_with_default(60, "start a window this often"),
    "--window-seconds": _option_with_default(
        STANDARD_RULE.window_seconds, "window length; must divide a day"
    ),
    "--delay-seconds": _option_with_default(
        STANDARD_RULE.delay_seconds, "how long an ended window waits"
    ),
    "--factor": _option_with_default(
        STANDARD_RULE.factor, "alert above this multiple of the usual count"
    ),
    "--pause-seconds": _option_with_default(
        COOLDOWN_SECONDS, "the least time between a company's notifications"
    ),
    "--forget-after": _optional_option(
        "AGE", "drop requests for older windows, such as '3 days'"
    ),
    "--trigger": _option_with_default(TRIGGER_INTERVAL, "time between batches"),
    "--refresh-seconds": _option_with_default(
        REFRESH_SECONDS, "time between refreshes"
    ),
    "--rows": _option_with_default(REPORT_ROWS, "how many rows to report"),
    "--latest": _option_with_default("clock", "what makes a slot the latest")
    | {"choices": list(LATEST_COLUMN_BY_MODE)},
    "--drain": _flag_option("take the present backlog and stop"),
    "--in-steps": _flag_option("keep to time order, for a job that is watching"),
    "--chart": _flag_option("give the chart's series instead of the table"),
    "--superseded": _flag_option("print the folders that are no longer in use instead"),
}
_THRESHOLD_OPTIONS = ("--window-seconds", "--factor")
_RULE_OPTIONS = (*_THRESHOLD_OPTIONS, "--delay-seconds")
_ALERT_OPTIONS = ("--alerts", "--database")
_TOPIC_OPTIONS = ("--topic", "--max-lead-seconds")
_STREAM_OPTIONS = (*_TOPIC_OPTIONS, "--checkpoint", "--trigger", "--drain")
_REFRESH_OPTIONS = ("--refresh-seconds", "--drain")
_REPORT_OPTIONS = ("--companies", "--rows", "--chart", "--output")

_COMMAND_OPTIONS = {
    commands.baseline: ("--logs", "--baseline", "--window-seconds"),
    commands.update_baseline: ("--logs", "--store", "--window-seconds"),
    commands.publish: (
        "--logs",
        "--topic",
        "--in-steps",
        "--window-seconds",
        "--delay-seconds",
    ),
    commands.watch: (
        "--baseline",
        *_ALERT_OPTIONS,
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
        "--health",
    ),
    commands.watch_sliding: (
        "--baseline",
        *_ALERT_OPTIONS,
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
        "--slide-seconds",
    ),
    commands.watch_distinct: (
        "--baseline",
        *_ALERT_OPTIONS,
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
    ),
    commands.watch_early: (
        "--baseline",
        *_ALERT_OPTIONS,
        *_STREAM_OPTIONS,
        *_THRESHOLD_OPTIONS,
        "--forget-after",
    ),
    commands.watch_adaptive: (
        "--levels",
        *_ALERT_OPTIONS,
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
    ),
    commands.notify: (
        "--baseline",
        "--table",
        *_STREAM_OPTIONS,
        *_RULE_OPTIONS,
        "--pause-seconds",
    ),
    commands.ingest: ("--table", *_STREAM_OPTIONS),
    commands.evidence: ("--baseline", "--table", *_STREAM_OPTIONS, *_RULE_OPTIONS),
    commands.quarantine: ("--table", *_STREAM_OPTIONS),
    commands.replay: (
        "--logs",
        "--topic",
        "--baseline",
        *_ALERT_OPTIONS,
        "--checkpoint",
        *_RULE_OPTIONS,
    ),
    commands.backfill: ("--logs", "--baseline", *_ALERT_OPTIONS, *_THRESHOLD_OPTIONS),
    commands.report: (*_ALERT_OPTIONS, "--latest", *_REPORT_OPTIONS),
    commands.follow_report: (
        "--alerts",
        "--store",
        "--latest",
        *_REFRESH_OPTIONS,
        *_REPORT_OPTIONS,
    ),
    commands.chain: (
        "--logs",
        *_TOPIC_OPTIONS,
        "--store",
        *_REPORT_OPTIONS,
        *_RULE_OPTIONS,
    ),
    commands.folders: ("--table", "--superseded"),
    commands.query: (),
}
# Per-command overrides for options with stricter requirements than the shared definition.
_OPTION_OVERRIDES = {
    (commands.quarantine, "--max-lead-seconds"): _required_option(
        "N", "keep lines dated this far ahead"
    ),
    (commands.replay, "--topic"): _required_option(
        "PATH", "the folder that stands in for the topic"
    ),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse and validate arguments, adding the ``command`` to run and the alert ``rule``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    rule_fields = (field.name for field in fields(AlertRule) if field.name in args)
    try:
        args.rule = AlertRule(**{name: getattr(args, name) for name in rule_fields})
    except ValueError as error:
        parser.error(str(error))
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="logspike", description="Find spikes in a filing archive's logs."
    )
    parser.add_argument(
        "--conf", action="append", type=_setting, help="a Spark setting, KEY=VALUE"
    )
    parser.set_defaults(conf=[], database=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            option_kwargs = _OPTIONS[option] | _OPTION_OVERRIDES.get(
                (command, option), {}
            )
            subparser.add_argument(option, **option_kwargs)
    _add_named_queries(subparsers.choices["query"])
    return parser


def _add_named_queries(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query_fn in named_queries().items():
        description = inspect.getdoc(query_fn)
        help_text = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=description)
        for option in ("--tables", "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
        if "store" in inspect.signature(query_fn).parameters:
            subparser.add_argument(
                "--store", **_OPTIONS["--store"] | {"required": False}
            )


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value
