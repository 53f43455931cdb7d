"""Training records from chats with tool calls.

Calls and results are joined by conversation and identifier. Calls may name
others whose results they need; levels from 0 put every call after those. The
arguments are checked against the tool's schema, and call and result become one
line of canonical JSON: sorted keys, no spaces, no escapes for letters.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.workspace import cut_lineage

_KINDS = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


def problem(value, schema: dict, where: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Understands type, enum, minimum, maximum, properties, required, items and
    additionalProperties (true or false).
    """
    kind = schema.get("type")
    if kind and (not isinstance(value, _KINDS[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{where} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{where} is not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{where} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{where}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{where}.{name} is not known"
            if found := problem(value[name], known.get(name, {}), f"{where}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := problem(item, schema.get("items", {}), f"{where}[{i}]"):
                return found
    return None


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _no_json(name: str):
    raise ValueError(f"{name} is not JSON")


def read_arguments(text: str | None, schema: dict | None) -> tuple[object, str | None]:
    """The arguments of a call, None if they cannot be written as JSON, and the first thing wrong with them."""
    try:
        value = json.loads(text or "", parse_constant=_no_json)
        canonical(value).encode()
        return value, "unknown tool" if schema is None else problem(value, schema)
    except UnicodeEncodeError:  # half of a surrogate pair, as in a cut-off emoji
        found = "arguments hold broken characters"
    except ValueError:
        found = "arguments are not JSON"
    except RecursionError:
        found = "arguments are nested too deeply"
    return None, "unknown tool" if schema is None else found


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one more than the highest they need.

    Calls on a circle, or behind one, have no row. Needs that name no call of
    the conversation are ignored. One pass per level, over the calls not yet placed.
    """
    needs = calls.select("conv_id", F.col("call_id").alias("later"), F.explode(F.array_distinct("needs")).alias("call_id"))
    needs = needs.join(calls.select("conv_id", "call_id"), ["conv_id", "call_id"], "left_semi")
    open_needs = cut_lineage(needs)
    waiting = open_needs.select("conv_id", F.col("later").alias("call_id"))
    placed = cut_lineage(calls.select("conv_id", "call_id").join(waiting, ["conv_id", "call_id"], "left_anti"))
    levels, level = placed.withColumn("level", F.lit(0)), 0
    while not placed.isEmpty() and not open_needs.isEmpty():
        level += 1
        rest = cut_lineage(open_needs.join(placed, ["conv_id", "call_id"], "left_anti"))
        freed = open_needs.select("conv_id", F.col("later").alias("call_id")).distinct()
        placed = cut_lineage(freed.join(rest.select("conv_id", F.col("later").alias("call_id")), ["conv_id", "call_id"], "left_anti"))
        levels = levels.union(placed.withColumn("level", F.lit(level)))
        open_needs = rest
    return levels


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: (conv_id, level, turn, call_id, problem, record).

    ``calls``: (conv_id, turn, call_id, tool, arguments as JSON text, needs as
    array of call ids). ``results``: (conv_id, call_id, turn, content). Of calls
    or results that repeat an identifier in a conversation, the earliest
    counts. Reading a conversation by level, turn and identifier gives an order
    in which everything a call needs comes first. ``problem`` says what is
    wrong (a missing result, arguments that break the schema, are no JSON, hold
    broken characters or are nested too deeply, an unknown tool, needs that go round in a circle) and is null for a sound
    call; a call without usable arguments has a null in their place. Results
    without a call, and rows with a null conversation or identifier, are left out.
    Without calls the result is empty.
    """
    first = F.struct("turn", "tool", "arguments", "needs")
    calls = calls.dropna(subset=["conv_id", "call_id"]).groupBy("conv_id", "call_id").agg(F.min(first).alias("c"))
    calls = cut_lineage(calls.select("conv_id", "call_id", "c.*"))
    answers = results.dropna(subset=["conv_id", "call_id"]).groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("answer")
    )
    linked = calls.drop("needs").join(answers, ["conv_id", "call_id"], "left").join(call_levels(calls), ["conv_id", "call_id"], "left")
    linked = linked.select(
        "conv_id", "level", "turn", "call_id", "tool", "arguments", F.col("answer").isNotNull().alias("answered"), F.col("answer.content").alias("content")
    )

    def write(frames):
        for frame in frames:
            problems, records = [], []
            for row in frame.itertuples(index=False):
                arguments, found = read_arguments(row.arguments, schemas.get(row.tool))
                if pd.isna(row.level):
                    found = found or "needs go round in a circle"
                if not row.answered:
                    found = found or "no result"
                call = {"arguments": arguments, "id": row.call_id, "name": row.tool}
                problems.append(found)
                records.append(canonical({"call": call, "result": row.content if row.answered else None}))
            frame = frame[["conv_id", "level", "turn", "call_id"]].assign(problem=problems, record=records)
            yield frame.astype({"level": "Int32"})

    kinds = dict(linked.dtypes)
    return linked.mapInPandas(
        write, f"conv_id {kinds['conv_id']}, level int, turn {kinds['turn']}, call_id string, problem string, record string"
    )
