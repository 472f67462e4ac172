"""Format conversations with tool calls as canonical JSON, with built-in functions only.

A message is a row with ``conv_id``, ``turn``, ``role`` and ``text``. It may make ``tool_calls``,
each with an ``id``, the tool's ``name``, its ``arguments`` as JSON text, and the ids that it
``depends_on``. Or it may be the result of a call, which it names in ``tool_call_id``.

Calls and results are hash-joined by identifier within their conversation. They are then put in
topological order: a call follows those that it depends on, and results follow the message that made
the calls, in the calls' order, wherever they were logged.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zeroifnull,
)

from logspike.llm.argument_schemas import Schema, find_schema_violation
from logspike.llm.columns import (
    join_null_safe,
    sanitize_text,
    with_column_evaluated_once,
)
from logspike.operators.joins import broadcast_if_small
from logspike.workspace import materialize

CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_KEYS = ["conv_id", "call_id"]
_PART_KEYS = ["conv_id", "part"]


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], turns_per_record: int = 2048
) -> DataFrame:
    """One record per conversation: its ``json``, counts, ``problems``, and whether it is ``valid``.

    ``tools`` gives the JSON Schema of each tool's arguments. The JSON has sorted keys, shortest
    numbers and no spaces, also inside the arguments. Nothing is dropped for being faulty; each
    problem is listed with its ``turn`` and ``call_id``.

    No record grows without bound. A conversation has a ``part`` for every ``turns_per_record``
    turns. If turn numbers repeat so much that a part has more rows than that, its messages are
    dealt to several records, numbered by ``overflow``.

    A null text is an empty one, and texts of any length are kept whole. Rows that are exactly
    repeated count once. Messages of the same turn are ordered by a hash of their content, and those
    without a turn form a part of their own. A null ``conv_id``, ``turn`` or ``role`` is a problem,
    and without a ``conv_id`` or an identifier nothing is linked. Where an identifier repeats, its
    first call is linked to its first result. An empty table gives no records. The two tool columns
    may be absent, and other columns are ignored.
    """
    rows = _normalise_messages(messages)
    calling = size("tool_calls") > 0
    answering = col("tool_call_id").isNotNull()
    callers = _with_ordered_calls(rows.filter(calling))
    calls = materialize(_validate_calls(callers, tools))
    results = rows.filter(~calling & answering).withColumn(
        "call_id", col("tool_call_id")
    )
    links = materialize(_match_calls_to_results(calls, results)).hint("shuffle_hash")

    parts = (
        _message_entries(rows.filter(~calling & ~answering)),
        _message_entries(callers),
        _result_entries(results, links),
        _call_problems(calls, links),
    )
    entries = reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), parts
    )
    return _build_records(_with_record_keys(entries, rows, turns_per_record))


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """The messages, each with ``own``, the key that orders it in its conversation."""
    present = {name.lower() for name in messages.columns}

    def optional(name: str, kind: str) -> Column:
        return col(name) if name in present else lit(None).cast(kind)

    def tidy(call: Column) -> Column:
        needs = array_compact(coalesce(call.depends_on, array()))
        fields = [call[name].alias(name) for name in ("id", "name", "arguments")]
        return struct(*fields, sort_array(array_distinct(needs)).alias("depends_on"))

    calls = coalesce(transform(optional("tool_calls", CALLS_SCHEMA), tidy), array())
    rows = messages.select(
        "conv_id",
        "turn",
        "role",
        sanitize_text("text").alias("text"),
        calls.cast(CALLS_SCHEMA).alias("tool_calls"),
        optional("tool_call_id", "string").alias("tool_call_id"),
    )
    digest = xxhash64(to_json(struct("role", "tool_calls", "tool_call_id")), "text")
    return rows.withColumn("own", struct("turn", digest.alias("digest")))


def _with_ordered_calls(callers: DataFrame) -> DataFrame:
    """Sort each message's calls by Kahn's algorithm, and add ``n_ordered``, how many it placed.

    Calls that are ready together keep their written order. Those that a cycle holds up come last.
    """

    def state(placed: Column, waiting: Column, moving: Column) -> Column:
        return struct(
            placed.alias("placed"), waiting.alias("waiting"), moving.alias("moving")
        )

    def release(last: Column, _: Column) -> Column:
        def blocked(call: Column) -> Column:
            return arrays_overlap(call.depends_on, last.waiting.id).eqNullSafe(True)

        ready = F.filter(last.waiting, lambda call: ~blocked(call))
        waiting = F.filter(last.waiting, blocked)
        moved = state(concat(last.placed, ready), waiting, size(ready) > 0)
        return when(last.moving, moved).otherwise(last)

    start = state(array().cast(CALLS_SCHEMA), col("tool_calls"), lit(True))
    return with_column_evaluated_once(
        callers, "sorted", aggregate("tool_calls", start, release)
    ).withColumns(
        {
            "tool_calls": concat("sorted.placed", "sorted.waiting"),
            "n_ordered": size("sorted.placed"),
        }
    )


def _validate_calls(callers: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """A row per call, with its ``place`` in the conversation and the ``faults`` of its own."""
    calls = callers.select("*", posexplode("tool_calls").alias("index", "call"))
    calls = with_column_evaluated_once(
        calls, "arguments", try_parse_json("call.arguments")
    )
    fault = when(col("arguments").isNull(), "malformed arguments")
    for name, schema in tools.items():
        broken = concat(
            lit("invalid arguments at "),
            find_schema_violation(col("arguments"), schema),
        )
        fault = fault.when(col("call.name") == name, broken)
    cycle = when(col("index") >= col("n_ordered"), "dependency cycle")
    return calls.select(
        "conv_id",
        "own",
        "call.depends_on",
        col("call.id").alias("call_id"),
        struct(col("own").alias("anchor"), (col("index") + 1).alias("rank")).alias(
            "place"
        ),
        array(fault.otherwise("unknown tool"), cycle).alias("faults"),
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each identifier's first call and first result. Keys are distinct, so none is hot."""
    asked = calls.groupBy(*_CALL_KEYS).agg(F.min("place").alias("first_call"))
    answered = results.groupBy(*_CALL_KEYS).agg(F.min("own").alias("first_result"))
    return asked.join(answered.hint("shuffle_hash"), _CALL_KEYS, "left")


def _message_entries(
    rows: DataFrame, place: Column | None = None, problem: Column | None = None
) -> DataFrame:
    """Each message as JSON, at ``place`` or else at its own, with what is wrong with it."""
    own_place = struct(col("own").alias("anchor"), lit(0).alias("rank"))
    place = own_place if place is None else coalesce(place, own_place)
    lacks = [when(isnull(name), f"no {name}") for name in ("conv_id", "turn", "role")]
    message = struct(
        place.alias("place"),
        size("tool_calls").alias("n_calls"),
        _message_json().alias("json"),
    )
    return rows.select(
        "conv_id",
        place.anchor.alias("anchor"),
        message.alias("message"),
        _problems_column(col("tool_call_id"), array(*lacks, lit(problem))),
    )


def _result_entries(results: DataFrame, links: DataFrame) -> DataFrame:
    first = col("own") == col("first_result")
    problem = when(isnull("first_call"), "result without call").when(
        ~first, "repeated result"
    )
    linked = results.join(links, _CALL_KEYS, "left")
    return _message_entries(linked, when(first, col("first_call")), problem)


def _call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    unlinked = when(col("place") != col("first_call"), "repeated identifier").when(
        isnull("first_result"), "call without result"
    )
    own = calls.join(links, _CALL_KEYS, "left").withColumn(
        "faults", array_append("faults", unlinked)
    )
    needed = links.withColumnRenamed("call_id", "needed")
    unmet = (
        calls.withColumn("needed", explode("depends_on"))
        .join(needed, ["conv_id", "needed"], "left")
        .filter(isnull("first_call") | (col("first_call.anchor") > col("own")))
        .withColumn("faults", array(lit("dependency not called before")))
    )
    entry = (
        "conv_id",
        col("own").alias("anchor"),
        _problems_column(col("call_id"), col("faults")),
    )
    return own.select(*entry).union(unmet.select(*entry)).filter(size("problems") > 0)


def _problems_column(call_id: Column, found: Column) -> Column:
    place = (col("own.turn").alias("turn"), call_id.alias("call_id"))
    listed = transform(
        array_compact(found), lambda what: struct(*place, what.alias("what"))
    )
    return listed.alias("problems")


def _message_json() -> Column:
    """Fields are named in sorted order, and a variant sorts its own. Null fields are left out."""

    def unless_empty(items: Column) -> Column:
        return when(size(items) > 0, items)

    def call_fields(call: Column) -> Column:
        arguments = coalesce(
            try_parse_json(call.arguments), call.arguments.cast("variant")
        )
        return struct(
            arguments.alias("arguments"),
            unless_empty(call.depends_on).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    calls = transform(unless_empty(col("tool_calls")), call_fields).alias("tool_calls")
    fields = struct(col("text").alias("content"), "role", "tool_call_id", calls)
    return to_json(fields, {"ignoreNullFields": "true"})


def _with_record_keys(
    entries: DataFrame, rows: DataFrame, turns_per_record: int
) -> DataFrame:
    def part(turn: str) -> Column:
        return floor(col(turn) / turns_per_record).alias("part")

    needed = ceil(count("*") / turns_per_record).alias("records")
    crowded = materialize(
        rows.groupBy("conv_id", part("turn")).agg(needed).filter("records > 1")
    )
    crowded = broadcast_if_small(crowded, crowded.count())
    keyed = join_null_safe(
        entries.select("*", part("anchor.turn")), crowded, _PART_KEYS, "left"
    )
    return keyed.withColumn("overflow", zeroifnull(pmod("anchor.digest", "records")))


def _build_records(entries: DataFrame) -> DataFrame:
    gathered = entries.groupBy(*_PART_KEYS, "overflow").agg(
        sort_array(collect_set("message")).alias("messages"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )
    messages = col("messages")
    record = concat(lit('{"messages":['), concat_ws(",", messages.json), lit("]}"))
    return gathered.select(
        *_PART_KEYS,
        "overflow",
        size(messages).alias("n_messages"),
        aggregate(messages.n_calls, lit(0), lambda total, n: total + n).alias(
            "n_calls"
        ),
        size(F.filter(messages, lambda message: message.place.rank > 0)).alias(
            "n_linked"
        ),
        (size("problems") == 0).alias("valid"),
        "problems",
        record.alias("json"),
    )
