"""Repair of damaged conversations with the fewest edits.

A sound conversation has turns whose roles begin with ``(s?(ua)+)?``: at most
one system turn, then user and assistant in turn.  Turns may be kept, given
another role, deleted, or put in; blank turns and copies must go.  What the
last turn that stays was (nothing yet, system, user or assistant) is all that
later turns depend on, so a whole stretch of turns is summed up by four costs.

The cheapest edits are found by divide and conquer: costs from the front and
costs from the back meet in the middle of a conversation, the cheapest crossing
is chosen, and both halves are solved in the same way.  No table of all turns
is kept: besides its edits, a conversation needs one byte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.llm.words import send_small_batches
from areastats.session import new_work_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn that is put in or given a role, which is the only one allowed there.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after keeping a turn, by the first letter of its role and the state before.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
# Turns to put in at the end.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
KEEP, RENAME, DELETE, PUT_IN = "KRDI"
RENAME_COST, DELETE_COST, PUT_IN_COST, TRUNCATED_COST = 2, 3, 2, 1
# A turn's code is its letter's place here, times 4, plus its fault.
LETTERS = ("s", "u", "a", "")
FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# A state that costs so much more than another is never on a cheapest way:
# putting turns in and deleting one leads from any state to what follows.
TOO_MUCH = 16
PIECE = 1 << 20

Costs = tuple[tuple[int, int] | None, ...]


@lru_cache(None)
def ways(code: int) -> list[tuple[int, int, int, str]]:
    """State before, state after, cost and edits of all ways to treat a turn.
    Turns put in before it belong to it, except before a deleted one, where
    they may as well follow."""
    letter, fault = LETTERS[code // 4], code % 4
    found = [(state, state, DELETE_COST, DELETE) for state in NEXT]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for first in NEXT:
        state = first
        for added in range(3):
            before, cost = PUT_IN * added, PUT_IN_COST * added + extra
            if state in KEPT[letter]:
                found.append((first, KEPT[letter][state], cost, before + KEEP))
            found.append((first, NEXT[state], cost + RENAME_COST, before + RENAME))
            state = NEXT[state]
    return found


@lru_cache(1 << 16)
def onward(costs: Costs, code: int) -> Costs:
    """Costs of the states after one more turn.  Each state has its cost above
    the cheapest one and the rank of its edits in alphabetical order, which
    decides between equal costs.  (No turn's edits begin another's, so two
    different ways are told apart by the first turn in which they differ.)"""
    best: dict[int, tuple[int, int, str]] = {}
    for source, target, cost, edits in ways(code):
        if costs[source]:
            way = costs[source][0] + cost, costs[source][1], edits
            best[target] = min(best.get(target, way), way)
    low = min(cost for cost, *_ in best.values())
    order = sorted(way[1:] for way in best.values())
    return tuple((best[s][0] - low, order.index(best[s][1:])) if s in best and best[s][0] - low <= TOO_MUCH
                 else None for s in NEXT)


@lru_cache(1 << 16)
def backward(costs: Costs, code: int) -> Costs:
    """Costs from the states before a turn to the end, above the cheapest."""
    best: dict[int, int] = {}
    for source, target, cost, _ in ways(code):
        if costs[target]:
            best[source] = min(best.get(source, 1 << 60), costs[target][0] + cost)
    low = min(best.values())
    return tuple((best[s] - low, 0) if s in best else None for s in NEXT)


def only(state: int) -> Costs:
    return tuple((0, 0) if s == state else None for s in NEXT)


def solve(codes: bytes, start: int, end: Costs) -> tuple[int, int, list[str]]:
    """Last state, cost and edits of each turn of the cheapest way from
    ``start`` to the ``end`` costs; the first in the alphabet of several."""
    if len(codes) == 1:
        _, edits, state, cost = min((cost + end[target][0], edits, target, cost)
                                    for source, target, cost, edits in ways(codes[0])
                                    if source == start and end[target])
        return state, cost, [edits]
    middle = len(codes) // 2
    front = reduce(onward, codes[:middle], only(start))
    back = reduce(backward, reversed(codes[middle:]), end)
    *_, crossing = min((front[s][0] + back[s][0], front[s][1], s) for s in NEXT if front[s] and back[s])
    _, cost, edits = solve(codes[:middle], start, only(crossing))
    state, more, rest = solve(codes[middle:], crossing, end)
    return state, cost + more, edits + rest


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits of a conversation, given as one code a turn."""
    end = tuple((PUT_IN_COST * MISSING[s], 0) for s in NEXT)
    state, cost, edits = solve(codes, START, end) if codes else (START, 0, [])
    return cost + end[state][0], "".join(edits) + PUT_IN * MISSING[state]


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id, turn, role, text``), nulls read as one space, with
    the columns that order a conversation: turn, role, the text's beginning and
    its digest.  They are small enough to be sorted without the text."""
    return (turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
            .withColumn("head", F.substring("text", 1, 40)).withColumn("digest", F.unhex(F.md5("text"))))


ORDER = ("conv_id", "turn", "role", "head", "digest")


def turn_codes(turns: DataFrame) -> DataFrame:
    """``code`` of each turn, in order; conversations lie in one partition."""
    bare = F.expr("trim(TRAILING ' \\t\\n\\u000b\\f\\r' FROM text)")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    letter = F.substring("role", 1, 1)
    fault = (F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    place = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    return (turns.select(*ORDER, F.right(bare, F.lit(1)).alias("last")).repartition("conv_id")
            .withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(*ORDER)
            .select("conv_id", "turn", (4 * place + fault).cast("int").alias("code")))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "piece int, audit string")


def conversation_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of REPORT from ordered codes.  The edits of a very long
    conversation come in several pieces; only the first has its counts."""
    legal = {(0, 1), (1, 2), (2, 1)}
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int32() if name == "piece" else pa.int64())
                        for name in (column.split()[0] for column in REPORT.split(", "))])
    rows: list[tuple] = []

    def close(conversation: int | None, codes: bytearray, numbers: list) -> None:
        cost, audit = cheapest_edits(bytes(codes))
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
        faults = [sum(codes.count(4 * letter + fault) for letter in range(4)) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        rows.append((conversation, gaps, *faults, numbers[3], cost, 0, audit[:PIECE]))
        for piece in range(1, -(-len(audit) // PIECE)):
            rows.append((conversation, *[None] * 6, piece, audit[piece * PIECE:(piece + 1) * PIECE]))

    current: tuple | None = None
    for batch in batches:
        for conversation, turn, code in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current[0] != conversation:
                if current:
                    close(*current)
                # first and last turn number, distinct ones, and roles that may not follow each other
                current = conversation, bytearray(), [turn, turn, 0, 0]
            _, codes, numbers = current
            if turn is not None:
                numbers[0] = turn if numbers[0] is None else numbers[0]
                numbers[2] += turn != numbers[1] or not numbers[2]
                numbers[1] = turn
            numbers[3] += bool(codes) and (codes[-1] // 4, code // 4) not in legal
            codes.append(code)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        rows = []
    if current:
        close(*current)
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


REPAIRED = "conv_id long, turn long, edit string, role string, text string"


def edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of REPAIRED from a conversation's edits followed by its turns."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()),
                        *((name, pa.string()) for name in ("edit", "role", "text"))])
    conversation, edits, at, state = None, "", 0, START
    rows: list[tuple] = []

    def put_in() -> None:
        nonlocal at, state
        while edits[at:at + 1] == PUT_IN:
            at, state = at + 1, NEXT[state]
            rows.append((conversation, None, PUT_IN, ROLES[state], ""))

    for batch in batches:
        for owner, audit, turn, role, text in zip(*(batch.column(c).to_pylist()
                                                    for c in ("conv_id", "audit", "turn", "role", "text"))):
            if audit is not None:
                if at:
                    put_in()
                if owner != conversation or at:
                    conversation, edits, at, state = owner, "", 0, START
                edits += audit
                continue
            put_in()
            edit, at = edits[at], at + 1
            if edit == RENAME:
                state = NEXT[state]
                role = ROLES[state]
            elif edit == KEEP:
                state = KEPT[role[0]][state]
            if edit != DELETE:
                rows.append((owner, turn, edit, role, text))
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
        rows.clear()
    if at:
        put_in()
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``).

    The first result has one row per conversation: gaps in its turn numbers,
    turns that are blank, duplicate or truncated (the first of these that
    holds), neighbours whose roles may not follow each other, the cost of the
    edits, and the edits.  The second holds the repaired turns, each beside the
    edit that it comes from; all turns of a conversation lie in one partition,
    in order.

    Turns are ordered by their number, nulls first; turns of one number by role
    and text.  A null role or text counts as one space, so such a turn is
    renamed or deleted.  Rows with a null ``conv_id`` are one conversation.  An
    empty table gives two empty results; other columns are ignored."""
    spark = turns.sparkSession
    send_small_batches(spark)
    folder = new_work_folder(spark, "conversations")
    turns = in_order(turns)
    turn_codes(turns).mapInArrow(conversation_reports, REPORT).write.parquet(folder)
    reports = spark.read.schema(REPORT).parquet(folder)
    both = (reports.select("conv_id", "piece", "audit")
            .unionByName(turns.withColumn("piece", F.lit(None).cast("int")), allowMissingColumns=True))
    repaired = (both.repartition("conv_id")
                .sortWithinPartitions("conv_id", F.asc_nulls_last("piece"), *ORDER[1:])
                .select("conv_id", "audit", "turn", "role", "text").mapInArrow(edited_turns, REPAIRED))
    pieces = reports.groupBy("conv_id").agg(
        *[F.max(name).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        joined(F.array_sort(F.collect_list(F.struct("piece", "audit")))).alias("audit"))
    return pieces, repaired


def joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["audit"]), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the lines ``role:text`` of each conversation in
    repaired ``turns``, hashed as they pass by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, first = None, None, True
        for batch in batches:
            ids, found = [], []
            for owner, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or owner != conversation:
                    if digest:
                        ids.append(conversation)
                        found.append(digest.hexdigest())
                    conversation, digest, first = owner, hashlib.sha256(), True
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.string())],
                                             ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])],
                                             ["conv_id", "sha256"])

    return turns.mapInArrow(run, "conv_id long, sha256 string")
