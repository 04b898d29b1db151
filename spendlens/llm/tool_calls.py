"""Formats the tool calls of chats as training messages.

Calls and results are joined by identifier, put in an order in which no call comes before one that it
depends on, checked against the tools' argument schemas, and written as canonical JSON: sorted keys, no
spaces, no escapes but the necessary ones.
"""

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.skew import salted_join
from spendlens.session import persist_table

#: Calls and dependencies up to which a conversation is ordered within one task.
TASK_LINKS = 100_000
_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_errors(value, schema: dict, path: str = "$") -> list[str]:
    """What breaks a JSON schema of `type`, `enum`, `required`, `properties`, `additionalProperties` and `items`."""
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("number", "integer")):
        return [f"{path}: not of type {kind}"]
    errors = [f"{path}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{path}.{k}: unknown" for k in sorted(value.keys() - known.keys())]
        errors += [e for k in sorted(value.keys() & known.keys()) for e in schema_errors(value[k], known[k], f"{path}.{k}")]
    elif isinstance(value, list) and "items" in schema:
        errors += [e for k, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{path}[{k}]")]
    return errors


def _message(call: dict, schemas: dict[str, dict]) -> tuple[list[str], str]:
    try:
        arguments = json.loads(call["arguments"] or "")
        schema = schemas.get(call["name"])
        errors = schema_errors(arguments, schema) if schema is not None else ["unknown tool"]
    except (ValueError, RecursionError):
        arguments, errors = call["arguments"], ["arguments are not JSON"]
    if not call["answered"]:
        errors = [*errors, "no result"]
    return errors, canonical_json({"id": call["call_id"], "name": call["name"], "arguments": arguments, "result": call["content"]})


def _depths(links: list[dict]) -> dict[str, int | None]:
    """How many calls in a row each call waits for, at most; None for calls in a cycle and those behind one."""
    depth = {link["call_id"]: 0 for link in links}
    open_, followers = dict.fromkeys(depth, 0), defaultdict(list)
    for link in links:
        if link["before"] is not None:
            open_[link["call_id"]] += 1
            followers[link["before"]].append(link["call_id"])
    ready = [call for call, n in open_.items() if not n]
    for call in ready:
        for follower in followers[call]:
            depth[follower] = max(depth[follower], depth[call] + 1)
            open_[follower] -= 1
            if not open_[follower]:
                ready.append(follower)
    return {call: None if open_[call] else n for call, n in depth.items()}


def _order_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chat in (row for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            depths = _depths(chat["links"])
            columns = [pa.array([chat["conv_id"]] * len(depths), pa.int64()), pa.array(depths, pa.string()), pa.array(depths.values(), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "call_id", "position"])


def _positions(calls: DataFrame, task_links: int) -> DataFrame:
    """`conv_id`, `call_id` and `position`: sorted by position and turn, every call follows those it waits for.

    Where calls wait only for calls of earlier turns, turns are such an order already and all positions are 0.
    In other conversations, calls that wait for none have position 0, and others one more than the last they
    wait for. Each such conversation is ordered within a task; only those of more than `task_links` calls and
    dependencies are ordered in rounds over the cluster, one for each link of their longest chain.
    """
    key = ["conv_id", "call_id"]
    known = calls.where("conv_id is not null and call_id is not null")
    nodes = known.groupBy(key).agg(F.max(F.coalesce("turn", F.lit(2**63 - 1))).alias("last"))
    waits = known.select(*key, "turn", F.explode("after").alias("before")).where("before is not null")
    waits = waits.groupBy(*key, "before").agg(F.min(F.coalesce("turn", F.lit(-(2**63)))).alias("first"))
    waits = waits.join(nodes.toDF("conv_id", "before", "last"), ["conv_id", "before"])
    links = waits.select(*key, "before", (F.col("last") >= F.col("first")).alias("late"))
    links = persist_table(links.union(nodes.select(*key, F.lit(None), F.lit(False))), "links")
    size = F.when(~F.max("late"), "in turn").when(F.count(F.lit(1)) <= task_links, "small").otherwise("large")
    links = persist_table(salted_join(links.drop("late"), links.groupBy("conv_id").agg(size.alias("chat")), "conv_id", salt_by="call_id"), "chats")
    in_turn = links.where("chat = 'in turn' and before is null").select(*key, F.lit(0).alias("position"))
    chats = links.where("chat = 'small'").groupBy("conv_id").agg(F.collect_list(F.struct("call_id", "before")).alias("links"))
    done = [in_turn, chats.mapInArrow(_order_chats, "conv_id long, call_id string, position int")]

    large = links.where("chat = 'large'")
    left, waits, position = large.where("before is null").select(key), large.where("before is not null").select(*key, "before"), 0
    while not left.isEmpty():
        ready = persist_table(left.join(waits, key, "left_anti"), "ready")
        if ready.isEmpty():
            break
        done.append(ready.withColumn("position", F.lit(position)))
        left = persist_table(left.join(ready, key, "left_anti"), "open")
        waits = persist_table(waits.join(ready.toDF("conv_id", "before"), ["conv_id", "before"], "left_anti"), "waits")
        position += 1
    found = left.withColumn("position", F.lit(None).cast("int"))
    for part in done:
        found = found.union(part)
    return found


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict], task_links: int = TASK_LINKS) -> DataFrame:
    """One message per call, with its place in its conversation.

    `calls` has `conv_id`, `turn`, `call_id`, `name`, `arguments` (JSON text) and `after` (call ids that it
    depends on); `results` has `conv_id`, `call_id` and `content`. Ids are a conv_id integer and a call_id
    string. Returns `conv_id`, `position`, `turn`, `call_id`, `errors` and `message`; sort by conv_id, position
    and turn to read a chat. Unknown dependencies are ignored; calls in a cycle, and those that wait for one,
    have no position. Of several results for a call the smallest text counts. Calls without a result, with
    bad arguments or with null ids stay, with what is wrong in `errors`. Repeated calls stay repeated.
    """
    key = ["conv_id", "call_id"]
    answers = results.groupBy(key).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    calls = calls.select(*key, "turn", "name", "arguments", "after")
    linked = calls.join(answers.hint("shuffle_hash"), key, "left").join(_positions(calls, task_links), key, "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors, messages = [], []
            for row in batch.to_pylist():
                wrong, message = _message(row, schemas)
                errors.append(wrong)
                messages.append(message)
            columns = [batch.column(c) for c in ("conv_id", "position", "turn", "call_id")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(errors, pa.list_(pa.string())), pa.array(messages, pa.string())],
                ["conv_id", "position", "turn", "call_id", "errors", "message"],
            )

    return linked.drop("after").mapInArrow(write, "conv_id long, position int, turn long, call_id string, errors array<string>, message string")
