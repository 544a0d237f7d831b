"""Link, order, validate and serialise chats with tool calls, using only Spark SQL.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may include ``tool_calls``, a list of
(id, name, arguments as JSON text). A message with the role ``tool`` instead holds the result of the
call identified by ``tool_call_id``. An argument ``{"$ref": id}`` references another call's result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_remove,
    array_repeat,
    array_sort,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    expr,
    flatten,
    floor,
    forall,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.json_schema import Schema, canonical_json, schema_violations
from tallyhouse.operators.ordering import with_row_number

CALL = "struct<id: string, name: string, arguments: string>"
CALLS_SCHEMA = f"array<{CALL}>"

_REFERENCE_PATTERN = r'\{"\$ref":"([^"\\]*)"\}'
_MESSAGE_KEY_COLUMNS = ["conversation", "at", "message"]
_CALL_KEY_COLUMNS = ["conversation", "call_id"]
_TURNS_PER_BLOCK = 256


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``turn``, ``role``, canonical ``json`` and ``problems``.

    ``position`` numbers a conversation's messages from 1 in topological order: turns keep their
    order, the calls in a message follow the calls they reference, and results follow the calling
    message in call order, wherever they were logged. ``tool_schemas`` maps each tool to the JSON
    Schema of its arguments. Invalid messages are kept and list their ``problems``. A duplicate call
    id resolves to its first occurrence, and an orphaned result stays at its own turn.

    Duplicate rows are dropped. Rows with a null ``conv_id`` form one conversation, null turns sort
    first, and ties within a turn are broken by content hash. Null calls are dropped, and other null
    values are omitted from the JSON. Texts are never truncated. Other columns are ignored. Turns
    are numbered in blocks to avoid collecting a whole conversation in one task.
    """
    deduplicated = _deduplicate_messages(messages)
    is_result = col("role").eqNullSafe("tool")
    call_messages = _with_ordered_calls(
        deduplicated.filter(~is_result & (size("tool_calls") > 0))
    )
    calls = call_messages.select(
        *_MESSAGE_KEY_COLUMNS, posexplode_outer("tool_calls").alias("step", "call")
    )
    calls = calls.withColumn("call_id", col("call.id"))
    first_calls = (
        calls.groupBy(*_CALL_KEY_COLUMNS)
        .agg(F.min(_call_site()).alias("owner"))
        .hint("shuffle_hash")
    )
    results = deduplicated.filter(is_result).withColumn("call_id", col("tool_call_id"))

    call_problems = flatten(
        transform("tool_calls", lambda call: _call_problems(call, tool_schemas))
    )
    link_problems = _link_problems(calls, first_calls, results)
    problems = concat(call_problems, "cycles", coalesce("link_problems", array()))
    orphan_text = _format_problem(col("call_id"), "result without a call")
    orphan_problem = when(col("owner").isNull(), orphan_text)
    serialised = (
        _serialise_with_anchor(
            deduplicated.filter(~is_result & (size("tool_calls") == 0)), array()
        )
        .union(
            _serialise_with_anchor(
                call_messages.join(link_problems, _MESSAGE_KEY_COLUMNS, "left"),
                problems,
            )
        )
        .union(
            _serialise_with_anchor(
                results.join(first_calls, _CALL_KEY_COLUMNS, "left"),
                array(orphan_problem),
                col("owner"),
            )
        )
    )
    block = floor(col("anchor.at") / _TURNS_PER_BLOCK)
    numbered = with_row_number(
        serialised, ["conversation"], ["anchor", "at", "json"], block, "position"
    )
    return numbered.select("conv_id", "position", "turn", "role", "json", "problems")


def build_transcripts(
    linked_messages: DataFrame, messages_per_part: int = 1_000
) -> DataFrame:
    """Build one canonical JSON document per ``conv_id`` and ``part``, with a ``faultless`` flag.

    Long conversations are split into multiple parts to bound the row size.
    """
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    part = floor((col("position") - 1) / messages_per_part).alias("part")
    return linked_messages.groupBy("conv_id", part).agg(
        concat(lit('{"messages":['), array_join(sorted_json, ","), lit("]}")).alias(
            "json"
        ),
        bool_and(size("problems") == 0).alias("faultless"),
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    calls = transform(
        array_compact("tool_calls"),
        lambda call: struct(
            *(call[name].alias(name) for name in ("id", "name", "arguments"))
        ),
    )
    normalised = messages.withColumn(
        "tool_calls", coalesce(calls, array()).cast(CALLS_SCHEMA)
    )
    return (
        normalised.select("conv_id", "turn", *content_cols)
        .distinct()
        .withColumn("conversation", to_json(struct("conv_id")))
        .withColumn("at", coalesce(col("turn").cast("long"), lit(-(1 << 63))))
        .withColumn("message", xxhash64(to_json(struct(*content_cols))))
    )


def _extract_references(call: Column) -> Column:
    references = regexp_extract_all(
        to_json(try_parse_json(call["arguments"])), lit(_REFERENCE_PATTERN)
    )
    return coalesce(references, array())


def _format_problem(call_id: Column, problem: Column | str) -> Column:
    return concat_ws(": ", call_id, lit(problem))


def _call_site() -> Column:
    """Return a struct of a call's position and tool name that sorts in conversation order."""
    return struct("at", "message", "step", "call.name")


def _with_ordered_calls(call_messages: DataFrame) -> DataFrame:
    """Sort each message's calls with Kahn's algorithm. Calls blocked by ``cycles`` sort last.

    Each level holds the calls that depend only on earlier levels. Stops at the first empty level.
    """
    calls = col("tool_calls")
    indices = transform("needs", lambda _, i: i)

    def get_dependencies(call: Column) -> Column:
        positions = transform(
            _extract_references(call), lambda id_: array_position(calls["id"], id_) - 1
        )
        return array_remove(positions.cast("array<int>"), -1)

    def assign_next_level(levels: Column, level: Column) -> Column:
        def assign_if_ready(assigned_level: Column, dependencies: Column) -> Column:
            is_ready = forall(
                dependencies, lambda dependency: levels[dependency].isNotNull()
            )
            return coalesce(assigned_level, when(is_ready, level))

        should_continue = (level == 0) | array_contains(levels, level - 1)
        return when(
            should_continue, zip_with(levels, "needs", assign_if_ready)
        ).otherwise(levels)

    initial_levels = array_repeat(lit(None).cast("int"), size("needs"))
    sort_keys = transform(
        "waves", lambda level, i: struct(level.isNull(), level, i.alias("number"))
    )
    cycle_problems = zip_with(
        "waves",
        calls,
        lambda level, call: when(
            level.isNull(), _format_problem(call["id"], "waits on a cycle")
        ),
    )
    return (
        call_messages.withColumn("needs", transform(calls, get_dependencies))
        .withColumn("waves", aggregate(indices, initial_levels, assign_next_level))
        .withColumn("cycles", cycle_problems)
        .withColumn(
            "tool_calls", transform(sort_array(sort_keys)["number"], lambda i: calls[i])
        )
    )


def _call_problems(call: Column, tool_schemas: Mapping[str, Schema]) -> Column:
    """Check a single call for malformed arguments, an unknown tool or schema violations."""

    def validate_arguments(arguments: Column) -> Column:
        case_expr = when(arguments.isNull(), array(lit("malformed arguments")))
        for name, schema in tool_schemas.items():
            violations = schema_violations(
                arguments, schema, exempt=f"^{_REFERENCE_PATTERN}$"
            )
            case_expr = case_expr.when(call["name"] == name, violations)
        return case_expr.otherwise(array(lit("unknown tool")))

    # Bind the parsed arguments via a one-element array to avoid reparsing for each schema keyword.
    problems = transform(array(try_parse_json(call["arguments"])), validate_arguments)[
        0
    ]
    return transform(problems, lambda problem: _format_problem(call["id"], problem))


def _link_problems(
    calls: DataFrame, first_calls: DataFrame, results: DataFrame
) -> DataFrame:
    """Check call ids, results and references across a conversation; list problems per message."""
    result_counts = (
        results.groupBy(*_CALL_KEY_COLUMNS)
        .agg(count("*").alias("answers"))
        .hint("shuffle_hash")
    )
    joined_calls = calls.join(first_calls, _CALL_KEY_COLUMNS, "left").join(
        result_counts, _CALL_KEY_COLUMNS, "left"
    )
    result_problem = (
        when(col("call_id").isNull(), "call without an id")
        .when(col("owner") != _call_site(), "id used before")
        .when(col("answers").isNull(), "no result")
        .when(col("answers") > 1, "several results")
    )
    references = calls.withColumn(
        "call_id", explode_outer(_extract_references(col("call")))
    )
    is_earlier = struct("owner.at", "owner.message") <= struct("at", "message")
    dangling_references = (
        references.dropna(subset="call_id")
        .join(first_calls, _CALL_KEY_COLUMNS, "left")
        .filter(col("owner").isNull() | ~is_earlier)
    )
    reference_problem = concat(lit("refers to no earlier call "), "call_id")
    problems = joined_calls.select(
        *_MESSAGE_KEY_COLUMNS, "call.id", result_problem.alias("problem")
    ).union(
        dangling_references.select(*_MESSAGE_KEY_COLUMNS, "call.id", reference_problem)
    )
    problem_list = collect_list(_format_problem(col("id"), col("problem"))).alias(
        "link_problems"
    )
    return (
        problems.dropna(subset="problem")
        .groupBy(*_MESSAGE_KEY_COLUMNS)
        .agg(problem_list)
    )


def _json_string(text: Column) -> Column:
    return to_json(text.cast("variant"))


def _json_object(**members: Column) -> Column:
    """Build a JSON object from the non-null members, whose values must already be JSON-encoded."""
    pairs = (concat(lit(f'"{name}":'), members[name]) for name in sorted(members))
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))


def _serialise_with_anchor(
    messages: DataFrame, problems: Column, call_site: Column | None = None
) -> DataFrame:
    """Serialise messages with an ``anchor`` sort key: ``call_site`` if set, else their position."""
    anchor = expr("struct(at, message, -1 AS step, string(NULL) AS name)")
    if call_site is not None:
        anchor = coalesce(call_site, anchor)

    def serialise_call(call: Column) -> Column:
        raw_arguments = call["arguments"]
        arguments = coalesce(canonical_json(raw_arguments), _json_string(raw_arguments))
        return _json_object(
            arguments=arguments,
            id=_json_string(call["id"]),
            name=_json_string(call["name"]),
        )

    serialised_calls = array_join(transform("tool_calls", serialise_call), ",")
    calls_json = concat(lit("["), serialised_calls, lit("]"))
    message_json = _json_object(
        content=_json_string(col("text")),
        name=_json_string(anchor["name"]),
        role=_json_string(col("role")),
        tool_call_id=_json_string(col("tool_call_id")),
        tool_calls=when(size("tool_calls") > 0, calls_json),
    )
    return messages.select(
        "conversation",
        "conv_id",
        "turn",
        "role",
        "at",
        anchor.alias("anchor"),
        message_json.alias("json"),
        array_sort(array_compact(problems.cast("array<string>"))).alias("problems"),
    )
