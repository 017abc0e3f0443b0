"""Chat formatting with minimum-cost role repair.

A conversation may open with a system turn; after it, user and assistant take turns,
the user first. A conversation that breaks this order is repaired by the cheapest mix of
merging a turn into the one before it, giving a turn another role, and inserting an
empty turn. Dynamic programming over the states of that automaton finds the mix.

Conversations are cut into parts of consecutive turn numbers. Each part is summed up as
the cost of crossing it from every state to every other, the parts of a conversation
are chained by those small tables, and then each part is repaired and rendered on its
own, so that a very long conversation is never in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grainline.llm.words import table
from grainline.session import materialized

#: States and roles: 0 is the start of a conversation, or a role that is not known.
ROLES = ("", "system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Which role may follow which state.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, LABEL = 1.0, 2.0, 3.0, 0.5
#: Turn numbers of one part.
PART_TURNS = 512
NEVER = float("inf")

#: How the cheapest repair of a whole conversation passes through one part.
PASSAGE = (
    T.StructType()
    .add("part", T.LongType())
    .add("entry", T.IntegerType())
    .add("leave", T.IntegerType())
    .add("last", T.BooleanType())
)
RENDERED = T.StructType().add("text", T.StringType()).add("n_turns", T.LongType()).add("n_changed", T.LongType())


def _moves(role: int, state: int) -> dict[int, tuple[float, int, bool]]:
    """The cheapest way to place a turn after a state: new state -> (cost, inserted role, merged)."""
    relabel = [0.0 if role == r else RELABEL if role else LABEL for r in range(len(ROLES))]
    found = [(relabel[r], r, 0, False) for r in FOLLOWS[state]]
    found += [(INSERT + relabel[r], r, between, False) for between in FOLLOWS[state] for r in FOLLOWS[between]]
    if state:
        found.append((MERGE + relabel[state], state, 0, True))
    best: dict[int, tuple[float, int, bool]] = {}
    for cost, after, inserted, merged in sorted(found):
        best.setdefault(after, (cost, inserted, merged))
    return best


MOVES = [[_moves(role, state) for state in range(len(ROLES))] for role in range(len(ROLES))]


def role_code(role: str | None) -> int:
    """0 for a missing or unknown role."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES else 0


def repair(roles: list[int], entry: int) -> tuple[list[float], list[list[tuple]]]:
    """Least cost of ending in each state, and per turn and state the move that led there."""
    costs = [0.0 if s == entry else NEVER for s in range(len(ROLES))]
    trail = []
    for role in roles:
        after: list[float] = [NEVER] * len(ROLES)
        taken: list[tuple] = [()] * len(ROLES)
        for state, so_far in enumerate(costs):
            if so_far < NEVER:
                for new, (cost, inserted, merged) in MOVES[role][state].items():
                    if so_far + cost < after[new]:
                        after[new], taken[new] = so_far + cost, (state, inserted, merged)
        costs = after
        trail.append(taken)
    return costs, trail


def render(turns: list[dict], entry: int, leave: int, last: bool) -> tuple[str, int, int]:
    """Text of one part, its number of turns, and how many input turns were changed."""
    codes = [role_code(t["role"]) for t in turns]
    _, trail = repair(codes, entry)
    moves, state = [], leave
    for taken in reversed(trail):
        before, inserted, merged = taken[state]
        moves.append((before, state, inserted, merged))
        state = before
    pieces, shown, changed = [], 0, 0
    for turn, code, (before, role, inserted, merged) in zip(turns, codes, reversed(moves)):
        text = (turn["text"] or "").replace("<|", "< |")
        if merged:
            pieces.append(f"\n\n{text}")
        else:
            for name, body in ([(ROLES[inserted], "")] if inserted else []) + [(ROLES[role], text)]:
                pieces.append(f"{'<|im_end|>' + chr(10) if before or shown else ''}<|im_start|>{name}\n{body}")
                shown += 1
        changed += merged or bool(inserted) or code != role
    return "".join(pieces) + ("<|im_end|>\n" if last else ""), shown, changed


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _crossing_costs(roles: pd.Series) -> pd.Series:
    return roles.map(lambda rs: [c for s in range(len(ROLES)) for c in repair([role_code(r) for r in rs], s)[0]])


@F.pandas_udf(T.ArrayType(PASSAGE))
def _chained(parts: pd.Series) -> pd.Series:
    n = len(ROLES)

    def chain(rows) -> list[dict]:
        costs, trail = [0.0] + [NEVER] * (n - 1), []
        for row in rows:
            ways = [[(costs[s] + row["costs"][s * n + t], s) for s in range(n)] for t in range(n)]
            trail.append([min(w)[1] for w in ways])
            costs = [min(w)[0] for w in ways]
        state, out = costs.index(min(costs)), []
        for i in reversed(range(len(rows))):
            entry = trail[i][state]
            out.append({"part": rows[i]["part"], "entry": entry, "leave": state, "last": i == len(rows) - 1})
            state = entry
        return out

    return parts.map(chain)


@F.pandas_udf(RENDERED)
def _rendered(turns: pd.Series, entry: pd.Series, leave: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = [render(*x) for x in zip(turns, entry, leave, last)]
    return pd.DataFrame(rows, columns=["text", "n_turns", "n_changed"])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Rendered conversations from rows (conv_id, turn, role, text).

    Returns conv_id, part, text, n_turns and n_changed. The texts of a conversation's
    parts, in order, make up its whole text; all but very long ones have one part.
    Repeated rows count once, turns with the same number stand in role and text order,
    turns without a number come last, missing texts are empty, unknown roles get the
    role that fits, and turns without a conversation are conversations of their own.
    Other columns are ignored.
    """
    own = F.concat(F.lit("turn "), F.xxhash64("turn", "role", "text").cast("string"))
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(2**62)).cast("long")
    parts = materialized(
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .withColumns({"chat": F.coalesce(F.concat(F.lit("chat "), F.col("conv_id").cast("string")), own), "part": part})
        .groupBy("chat", "part")
        .agg(
            F.first("conv_id").alias("conv_id"),
            F.sort_array(
                F.collect_list(F.struct(F.col("turn").isNull().alias("late"), "turn", "role", "text"))
            ).alias("turns"),
        ),
        "chat-parts",
    )
    states = (
        parts.select("chat", "part", _crossing_costs("turns.role").alias("costs"))
        .groupBy("chat")
        .agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("parts"))
        .select("chat", F.inline(_chained("parts")))
    )
    return (
        parts.join(states, ["chat", "part"])
        .withColumn("shown", _rendered("turns", "entry", "leave", "last"))
        .select("conv_id", "part", "shown.*")
    )


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """All stored conversations, repaired and rendered."""
    return formatted_chats(table(spark, tables, "conversations"))
