"""Tool calls of an assistant's chats, each with the results that answer it.

A call's id may be used again in a conversation, so a result belongs to the latest
call with its id before it.  Calls and results are ordered within each id, not within
each conversation, so a very long conversation is spread over the cluster.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from candlepath.session import read_table

#: Calls are numbered within so many turns at a time, and the numbers of earlier turns are added.
TURNS = 1024

TOOL_CALL_LINKS_SQL = r"""
with messages as (select distinct on (conv_id, turn) * from tool_messages),
listed as (
    select conv_id, turn, unnest(range(1, len(tool_calls) + 1)) as position, unnest(tool_calls) as c
    from messages where role = 'assistant'
),
calls as (
    select conv_id, turn, position, row_number() over (partition by conv_id order by turn, position) as call_no,
        c.call_id as call_id, c.name as name, c.arguments as arguments
    from listed
),
answers as (
    select r.conv_id, r.turn, r.tool_call_id, r.text, max(c.call_no) as call_no
    from messages r
    left join calls c on c.conv_id = r.conv_id and c.call_id = r.tool_call_id and c.turn < r.turn
    where r.role = 'tool'
    group by all
)
select c.conv_id, c.turn, cast(c.position as int) as position, c.call_no, c.call_id, any_value(c.name) as name,
    any_value(c.arguments) as arguments,
    c.call_id is not null and any_value(c.name) is not null
        and coalesce(any_value(case when json_valid(c.arguments) then json_type(c.arguments) end) = 'OBJECT', false)
        -- DuckDB also reads NaN, infinities and trailing commas, which are no JSON outside strings
        and not regexp_matches(regexp_replace(any_value(c.arguments), '"(\\.|[^"\\])*"', '', 'g'), '(?i)nan|inf|,\s*[}\]]') as valid,
    count(a.turn) as results, min(a.turn) as result_turn, arg_min_null(a.text, a.turn) as result
from calls c left join answers a on a.conv_id = c.conv_id and a.call_no = c.call_no
group by c.conv_id, c.turn, c.position, c.call_no, c.call_id
union all
select conv_id, turn, 0, null, tool_call_id, null, null, false, 0, turn, text from answers where call_no is null
"""


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def _is_object(text: str | None) -> bool:
    try:
        # numbers stay text, since only their form matters; NaN and Infinity are no JSON
        return isinstance(json.loads(text or "", parse_int=str, parse_float=str, parse_constant=_refuse), dict)
    except (ValueError, RecursionError):
        return False


@F.pandas_udf(BooleanType())
def is_json_object(texts: pd.Series) -> pd.Series:
    """Whether each text is exactly one JSON object; false for NULL and for objects nested too deeply to read."""
    return texts.map(_is_object).astype(bool)


def _number(calls: DataFrame) -> DataFrame:
    """Add ``call_no``, a call's place in its conversation by turn and position, from 1."""
    calls = calls.withColumn("stretch", F.floor(F.col("turn") / TURNS))
    sizes = calls.groupBy("conv_id", "stretch").agg(F.count("*").alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("conv_id").orderBy("stretch")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy("turn", "position"))
    numbered = calls.withColumn("within", within).join(sizes.select("conv_id", "stretch", earlier.alias("earlier")), ["conv_id", "stretch"])
    return numbered.withColumn("call_no", F.col("earlier") + F.col("within")).drop("stretch", "within", "earlier")


def answer_calls(messages: DataFrame) -> DataFrame:
    """One row for every tool call, and one for every result that answers none.

    ``messages``: conv_id, turn, role, text, tool_calls (call_id, name, arguments) and
    tool_call_id; other columns are ignored.  Messages with equal conv_id and turn are
    copies, of which one counts.  A result answers the latest earlier call of its
    conversation with its id; NULL equals nothing.  Of several results, ``results``
    counts all, and ``result_turn`` and ``result`` are those of the first.  ``valid`` tells
    whether a call has an id, a name and one JSON object as arguments.  A result without
    a call has position 0.  An empty table gives an empty one.
    """
    messages = messages.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id").dropDuplicates(["conv_id", "turn"])
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
    calls = _number(calls.select("conv_id", "turn", (F.col("place") + 1).alias("position"), "call.*"))
    results = messages.where("role = 'tool'").select("conv_id", "turn", F.lit(0).alias("position"), F.col("tool_call_id").alias("call_id"), F.struct("turn", "text").alias("answer"))
    both = calls.unionByName(results, allowMissingColumns=True)

    # messages without an id meet nothing, so their turn keeps them apart
    one_id = ["conv_id", "call_id", "alone"]
    both = both.withColumn("alone", F.when(F.col("call_id").isNull(), F.col("turn")))
    own = F.struct("turn", "position")
    latest = F.last(F.when(F.col("answer").isNull(), own), ignorenulls=True).over(Window.partitionBy(*one_id).orderBy("turn", "position"))
    both = both.withColumn("at", F.coalesce(latest, own))

    of_call = lambda name: F.max(name).alias(name)
    linked = both.groupBy(*one_id, "at").agg(*map(of_call, ("call_no", "name", "arguments")), F.count("answer").alias("answers"), F.min("answer").alias("first"))
    is_call: Column = F.col("call_no").isNotNull()
    return linked.select(
        "conv_id",
        "at.turn",
        "at.position",
        "call_no",
        "call_id",
        "name",
        "arguments",
        (F.col("call_id").isNotNull() & F.col("name").isNotNull() & is_json_object("arguments")).alias("valid"),
        F.when(is_call, F.col("answers")).otherwise(0).alias("results"),
        F.col("first.turn").alias("result_turn"),
        F.col("first.text").alias("result"),
    )


def tool_call_links(spark: SparkSession, root: str) -> DataFrame:
    """Every tool call of the assistant's chats with its first result."""
    return answer_calls(read_table(spark, root, "tool_messages"))
