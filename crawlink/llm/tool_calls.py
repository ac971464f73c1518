"""Link the tool calls of conversations to their results and write them in canonical form.

Calls and results meet by conversation and call id. A call whose arguments refer to the result of
another call comes after it: calls without open references form the first wave, those that only
need earlier waves the next, and calls that wait for each other have none. Arguments are checked
against the tool's schema and written as JSON with sorted keys and no spare white space. All of it
is DataFrame expressions; no conversation is ever gathered into one row or task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlink.operators.ordering import with_position
from crawlink.session import shared_dir

#: An argument of the form {"$result": "<call id>"} stands for the result of that call.
REFERENCE = "$result"
_KINDS = {"string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "boolean": "^BOOLEAN$",
          "object": "^OBJECT.*$", "array": "^ARRAY.*$", "null": "^VOID$"}
# The id in JSON text without spare white space: up to the first quote that is not escaped.
_REFERRED = r"""(?s)[{,]"\$result":"(.*?(?<!\\)(?:\\\\)*)\""""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _schema_problems(value: Column, schema: Mapping, path: str = "") -> Column:
    """What a JSON value and all that is nested in it have against a schema, as an array of texts. A
    reference stands for a value that is not known yet, so it has nothing against any schema."""
    none = F.array().cast("array<string>")
    inner = f"{path}." if path else ""

    def joined(parts: list[Column]) -> Column:
        return F.concat(none, *(F.coalesce(part, none) for part in parts))

    def of_fields(fields: Column) -> Column:
        wanted, known = (F.array(*map(F.lit, schema.get(k, []))).cast("array<string>") for k in ("required", "properties"))
        parts = [F.transform(F.array_except(wanted, F.map_keys(fields)), lambda k: F.concat(F.lit(f"missing {inner}"), k))]
        if "properties" in schema:
            parts.append(F.transform(F.array_except(F.map_keys(fields), known), lambda k: F.concat(F.lit(f"unexpected {inner}"), k)))
        return joined(parts + [F.when(F.map_contains_key(fields, name), _schema_problems(fields[name], part, inner + name))
                               for name, part in schema.get("properties", {}).items()])

    def of_kind(kind: Column) -> Column:
        parts = []
        kinds = schema.get("type", [])
        if kinds:
            patterns = [_KINDS.get(k, ".*") for k in ([kinds] if isinstance(kinds, str) else kinds)]
            parts.append(F.when(~kind.rlike("|".join(patterns)), F.array(F.lit(f"wrong type {path}"))))
        if "enum" in schema:
            allowed = F.array(*(F.to_json(F.parse_json(F.lit(json.dumps(v)))) for v in schema["enum"])).cast("array<string>")
            parts.append(F.when(~F.array_contains(allowed, F.to_json(value)), F.array(F.lit(f"not allowed {path}"))))
        if "properties" in schema or "required" in schema:
            parts.append(F.when(kind.startswith("OBJECT"), _once(F.from_json(F.to_json(value), "map<string, variant>"), of_fields)))
        if "items" in schema:
            parts.append(F.when(kind.startswith("ARRAY"), F.array_distinct(F.flatten(F.transform(
                F.from_json(F.to_json(value), "array<variant>"), lambda v: _schema_problems(v, schema["items"], f"{path}[]"))))))
        return F.when(kind.rlike(r"^OBJECT<`?\$result`?: STRING"), none).otherwise(joined(parts))

    return _once(F.schema_of_variant(value), of_kind)


def _waves(needs: DataFrame) -> DataFrame:
    """``conv_id, call_id, wave`` of the calls with references, from 1; none for those in or behind
    a cycle. ``needs`` holds ``conv_id, call_id, other``. One round per wave."""
    waves = needs.select("conv_id", "call_id", F.lit(0).alias("wave")).limit(0)
    waiting, left, wave = needs, needs.count(), 0
    while left:
        wave += 1
        blocked = waiting.select("conv_id", "call_id").distinct()
        rest = waiting.join(blocked.withColumnRenamed("call_id", "other"), ["conv_id", "other"], "left_semi").select(
            "conv_id", "call_id", "other").checkpoint()
        done = blocked.join(rest, ["conv_id", "call_id"], "left_anti").withColumn("wave", F.lit(wave))
        waves = waves.union(done)
        before, left, waiting = left, rest.count(), rest
        if left == before:
            break
    return waves


def link_tool_calls(events: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call of ``events`` (``conv_id, turn, kind, call_id, name, content``).

    ``kind`` is ``call`` (``content``: JSON arguments) or ``result`` (``content``: its text); other
    rows and columns are ignored. ``tools`` maps a tool's name to the JSON schema of its arguments, of
    which ``type`` (one or a list), ``enum``, ``properties``, ``required`` and ``items`` are checked at
    any depth. The schemas become part of the query plan.

    Returns ``conv_id, turn, call_id, name, wave, position, problems, answered, canonical``.
    ``position`` orders the calls of a conversation by wave, turn and id, calls without a wave last.
    ``problems`` lists, sorted: ``arguments are not an object``, ``cycle``, ``unknown tool``, and
    ``missing``, ``unexpected``, ``wrong type`` or ``not allowed`` with the argument's path, such as
    ``filter.tags[]``. References count wherever they stand in the arguments. ``canonical`` is JSON of
    id, name, arguments (null if unreadable) and result. Of several results for an id the earliest
    counts. Repeated calls are kept apart and share a result. Calls without an id get no result.
    """
    spark = events.sparkSession
    shared_dir(spark)
    calls = events.where("kind = 'call'").select(
        "conv_id", "turn", "call_id", "name", F.expr("try_parse_json(content)").alias("parsed")).select(
        "conv_id", "turn", "call_id", "name", "parsed",
        F.expr("CASE WHEN schema_of_variant(parsed) LIKE 'OBJECT%' THEN to_json(parsed) END").alias("arguments"),
    )
    refers = F.transform(F.regexp_extract_all("arguments", F.lit(_REFERRED)),
                         lambda r: F.from_json(F.concat(F.lit('["'), r, F.lit('"]')), "array<string>")[0])
    against = F.when(~F.coalesce(F.col("name").isin(list(tools)), F.lit(False)), F.array(F.lit("unknown tool")))
    for name, schema in tools.items():
        against = against.when(F.col("name") == name, _schema_problems(F.col("parsed"), {"properties": {}, **schema}))
    none = F.array().cast("array<string>")
    problems = F.array_sort(F.concat(
        F.when(F.col("arguments").isNull(), F.array(F.lit("arguments are not an object"))).otherwise(none), F.coalesce(against, none)))
    checked = calls.select("conv_id", "turn", "call_id", "name", "arguments", refers.alias("refers"),
                           problems.alias("problems")).checkpoint()

    ids = checked.select("conv_id", F.col("call_id").alias("other")).distinct()
    needs = checked.select("conv_id", "call_id", F.explode("refers").alias("other")).distinct().join(
        ids, ["conv_id", "other"], "left_semi").select("conv_id", "call_id", "other").checkpoint()
    waves = _waves(needs)
    held = needs.select("conv_id", "call_id").distinct().join(waves, ["conv_id", "call_id"], "left").select(
        "conv_id", "call_id", F.coalesce("wave", F.lit(-1)).alias("wave"))

    results = events.where("kind = 'result' AND call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "content")).alias("result"))
    linked = (
        checked.join(held, ["conv_id", "call_id"], "left").join(results, ["conv_id", "call_id"], "left")
        .withColumn("wave", F.nullif(F.coalesce("wave", F.lit(0)), F.lit(-1)))
        .withColumn("problems", F.when(F.col("wave").isNull(), F.array_sort(F.array_append("problems", F.lit("cycle")))).otherwise(F.col("problems")))
        .withColumn("canonical", F.to_json(F.struct(
            F.expr("parse_json(arguments)").alias("arguments"), F.col("call_id").alias("id"), "name",
            F.col("result.content").alias("result")), {"ignoreNullFields": "false"}))
        .select("conv_id", "turn", "call_id", "name", "wave", "problems", F.col("result").isNotNull().alias("answered"), "canonical")
    )
    order = [F.col("conv_id"), F.coalesce("wave", F.lit(2**31 - 1)), F.col("turn"), F.col("call_id"), F.col("canonical")]
    numbered = with_position(linked, order).withColumnRenamed("position", "overall")
    first = numbered.groupBy("conv_id").agg(F.min("overall").alias("first")).withColumnRenamed("conv_id", "conv")
    return numbered.join(first, F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", "turn", "call_id", "name", "wave", (F.col("overall") - F.col("first") + 1).alias("position"),
        "problems", "answered", "canonical")
