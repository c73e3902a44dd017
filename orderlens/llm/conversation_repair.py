"""Repair of damaged conversations by the cheapest edits.

Turns become symbols: the role's initial and the turn's fault. Equal symbols in a row form
a run. What is left to pay from each state of a conversation follows from its end: a run
is passed by the binary powers of its symbol's min-plus transition, which are kept for all
conversations. From the start, the edits are then chosen one by one so that they add up
to that cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby, pairwise
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.workspace import new_run_dir

#: Turns of a conversation whose symbols travel together.
BLOCK_TURNS_LOG2 = 10
#: What the edits cost. A turn that stays though it breaks off costs BROKEN more.
REROLE, DELETE, INSERT, BROKEN = 2, 3, 2, 1
#: A symbol is a letter for role and fault: its number is four times the role's plus the fault's.
ROLES, FAULTS = "sua", ("", "blank", "duplicate", "truncated")
#: States of the repaired part: empty, a system turn, a user turn last, an assistant turn last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after one more turn of a role; a user or an assistant turn can follow in one way only.
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT = {state: role for role in "ua" for state in AFTER[role]}
AUDIT_NAMES = str.maketrans("uaUA", "RRII")
Costs = tuple[float, ...]


def edits_for(symbol: str, state: int) -> list[tuple[str, str, float, int]]:
    """(name in the audit, code, cost, next state) of all edits that use up a turn.

    Codes are D, K, and u or a for a turn that becomes a user's or an assistant's.
    """
    role, fault = divmod(ord(symbol) - ord("a"), 4)
    edits = [("D", "D", DELETE, state)]
    if FAULTS[fault] not in ("blank", "duplicate"):
        extra = BROKEN if FAULTS[fault] == "truncated" else 0
        if role < 3 and state in AFTER[ROLES[role]]:
            edits.append(("K", "K", extra, AFTER[ROLES[role]][state]))
        edits.append(("R", NEXT[state], REROLE + extra, AFTER[NEXT[state]][state]))
    return edits


def passed(power: tuple[Costs, ...], left: Costs) -> Costs:
    """What is left to pay before a transition, given what is left after it."""
    return tuple(min(a + b for a, b in zip(row, left, strict=True)) for row in power)


def _inserted(left: list[float]) -> Costs:
    """The same where turns may be inserted first."""
    for _ in range(3):
        left = [min(cost, INSERT + left[AFTER[NEXT[state]][state]]) for state, cost in enumerate(left)]
    return tuple(left)


#: What the end costs from each state: a conversation ends empty or with an assistant turn.
END = _inserted([0, inf, inf, 0])


@cache
def transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over 2**power turns of one symbol."""
    if power:
        half = transition(symbol, power - 1)
        columns = [passed(half, tuple(row[k] for row in half)) for k in range(4)]
    else:
        columns = [_inserted([min((cost for _, _, cost, after in edits_for(symbol, state) if after == k), default=inf) for state in range(4)]) for k in range(4)]
    return tuple(zip(*columns, strict=True))


def cheapest_edits(symbols: str) -> tuple[int, list[str]]:
    """The least cost and the codes for each turn; of equal costs, the audit that sorts first.

    U and A stand for a user or an assistant turn inserted at this point. Those inserted
    after the last turn follow its own code.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    left = [END]
    for symbol, length in reversed(runs):
        cost = left[-1]
        for power in range(length.bit_length()):
            if length >> power & 1:
                cost = passed(transition(symbol, power), cost)
        left.append(cost)
    total, state, codes = int(left[-1][EMPTY]), EMPTY, []
    for (symbol, length), after in zip(runs, reversed(left[:-1]), strict=True):
        within = [after]
        for _ in range(length):
            within.append(passed(transition(symbol, 0), within[-1]))
        for k in range(length, 0, -1):
            code = ""
            while True:
                options = [(name, c, cost + within[k - 1][to], to, True) for name, c, cost, to in edits_for(symbol, state)]
                role = NEXT[state]
                options.append(("I", role.upper(), INSERT + within[k][AFTER[role][state]], AFTER[role][state], False))
                _, chosen, _, state, used = min(x for x in options if x[2] == within[k][state])
                code += chosen
                if used:
                    break
            codes.append(code)
    while codes and END[state]:
        codes[-1] += NEXT[state].upper()
        state = AFTER[NEXT[state]][state]
    return total, codes


@lru_cache(100_000)
def _short_edits(symbols: str) -> tuple[int, list[str]]:
    return cheapest_edits(symbols)


def ordered_turns(conversations: DataFrame, id_column: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """The turns in order (conv, turn, role, text, place), and their symbols (conv, place, symbol).

    Turns go by number (null first), then role and text. They are sorted in ranges, so a
    long conversation is spread over many tasks. A null role or text counts as one space.
    A turn's fault is the first of these: blank; duplicate, if the conversation has the same
    role and text before; truncated, if it doesn't end with a full stop or the like.
    """
    spark, root = conversations.sparkSession, new_run_dir(conversations.sparkSession, "conversations")
    order = ["conv", "turn", "role"]
    rows = conversations.select(F.col(id_column).alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # The beginning of a text sorts as the text does, and keeps the borders of the ranges short.
    ranges = rows.repartitionByRange(*order, F.substring("text", 1, 60)).sortWithinPartitions(*order, "text")
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    said = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    ranges.select("*", F.monotonically_increasing_id().alias("place"), fault.alias("fault"), said.alias("said")).write.option("compression", "zstd").parquet(f"{root}/turns")
    turns = spark.read.parquet(f"{root}/turns")
    # Only the places of first sayings travel, so what is said a million times is no heavy join key.
    first = turns.groupBy("conv", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when((F.col("fault") != 1) & F.col("first").isNull(), 2).otherwise(F.col("fault"))
    symbols = turns.select("conv", "place", role.alias("number"), "fault").join(first, "place", "left").select("conv", "place", F.char(97 + 4 * F.col("number") + fault).alias("symbol"))
    return turns, symbols


def find_repairs(symbols: DataFrame) -> DataFrame:
    """One row for each block of turns: (conv, block, start, codes), codes[i] for the turn at place start + i.

    The first block of a conversation also has its blank, duplicate, truncated and illegal
    turns, the cost and the audit; these are null elsewhere. One task holds a letter for
    each turn of a conversation, as the audit does, and never its texts.
    """
    block = symbols.groupBy("conv", F.shiftright("place", BLOCK_TURNS_LOG2).alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("turns"))
    blocks = block.select("conv", "block", F.col("turns")[0]["place"].alias("start"), F.array_join("turns.symbol", "").alias("symbols"))

    def run(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("block")
        texts = parts["symbols"].to_pylist()
        symbols = "".join(texts)
        cost, codes = (_short_edits if len(symbols) <= 64 else cheapest_edits)(symbols)
        ends = [0]
        for text in texts:
            ends.append(ends[-1] + len(text))
        faults = [(ord(x) - 97) % 4 for x in symbols]
        initials = [ROLES[r] if (r := (ord(x) - 97) // 4) < 3 else "-" for x in symbols]
        told = {f"{name}_turns": faults.count(k) for k, name in enumerate(FAULTS) if name}
        told["illegal_pairs"] = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
        told |= {"cost": cost, "audit": "".join(codes).translate(AUDIT_NAMES)}
        columns = {"conv": parts["conv"], "block": parts["block"], "start": parts["start"], "codes": pa.array([codes[a:b] for a, b in pairwise(ends)], pa.list_(pa.string()))}
        return pa.table(columns | {name: pa.array([value] + [None] * (len(texts) - 1)) for name, value in told.items()})

    id_type = symbols.schema["conv"].dataType.simpleString()
    counts = "blank_turns long, duplicate_turns long, truncated_turns long, illegal_pairs long, cost long, audit string"
    return blocks.groupBy("conv").applyInArrow(run, f"conv {id_type}, block long, start long, codes array<string>, {counts}").checkpoint()


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv, place, line, role, text): the turns of the repaired conversations, in order of place and line."""
    edits = repairs.select(F.col("conv").alias("own"), "block", "start", "codes")
    same = F.col("conv").eqNullSafe(F.col("own")) & (F.shiftright("place", BLOCK_TURNS_LOG2) == F.col("block"))
    code = F.element_at("codes", (F.col("place") - F.col("start") + 1).cast("int"))
    role = lambda c: F.when(c == "K", F.col("role")).when(F.lower(c) == "u", "user").otherwise("assistant")
    lines = F.transform(F.regexp_extract_all(code, F.lit("[^D]"), F.lit(0)), lambda c: F.struct(role(c).alias("role"), F.when(c.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))
    return turns.join(edits, same).select("conv", "place", F.posexplode(lines).alias("line", "said")).select("conv", "place", "line", "said.role", "said.text")


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv, digest): SHA-256 of each conversation written as ``role:text`` lines.

    Turns stream through the digest in order, so a long conversation needs no more memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, conv = None, None
        for batch in batches:
            convs, digests = [], []
            for own, role, text in zip(batch["conv"].to_pylist(), batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if digest is None or own != conv:
                    if digest:
                        convs.append(conv), digests.append(digest.hexdigest())
                    digest, conv = sha256(f"{role}:{text}".encode()), own
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(convs, batch["conv"].type), pa.array(digests, pa.string())], ["conv", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch["conv"].type), pa.array([digest.hexdigest()])], ["conv", "digest"])

    id_type = repaired.schema["conv"].dataType.simpleString()
    return repaired.repartition("conv").sortWithinPartitions("conv", "place", "line").select("conv", "role", "text").mapInArrow(run, f"conv {id_type}, digest string")


def repair_conversations(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair and a digest of the result.

    Columns: id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbouring turns that can't follow each other), cost,
    audit and repaired_sha256. A repaired conversation is empty, or an optional system turn
    and then user and assistant turns in alternation. The audit has the initials of the
    edits in order: keep, rerole, delete and insert. Rows without an id form a
    conversation of their own. Other columns than turn, role and text are not read.
    """
    turns, symbols = ordered_turns(conversations, id_column)
    repairs = find_repairs(symbols)
    numbers = turns.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    told = repairs.where("audit is not null").drop("block", "start", "codes")
    digests = text_digests(repaired_turns(turns, repairs))
    keyed = lambda df, name: df.withColumnRenamed("conv", name)
    found = told.join(keyed(numbers, "numbered"), F.col("conv").eqNullSafe(F.col("numbered"))).join(keyed(digests, "digested"), F.col("conv").eqNullSafe(F.col("digested")), "left")
    return found.select(
        F.col("conv").alias(id_column), "gaps", F.col("blank_turns").alias("blank"), F.col("duplicate_turns").alias("duplicate"), F.col("truncated_turns").alias("truncated"),
        F.col("illegal_pairs").alias("illegal"), "cost", "audit", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
