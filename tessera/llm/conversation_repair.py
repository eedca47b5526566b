"""Repair of conversation structure at the least cost, by Knuth's lightest derivations.

A repaired conversation is empty, or holds turns of user and assistant in alternation
behind one system turn at most. Every row is kept, given another role or deleted, and
turns without text can be inserted. An item (i, state) says that the first i steps can
be repaired so that the roles end in that state; it follows from an item of the step
before and from one way to repair the step. Items are taken from an agenda by rising
(cost, audit), where the audit lists the edits' initials. No deduction lowers this
weight, so an item is final when taken and the search ends at the goal.

A step is a row, or a whole run of rows whose ways from state to state have been
derived already. So conversations of any length are repaired in parts: rows are
sorted across the cluster, each task derives the ways through its part of a
conversation, and a last derivation puts the parts together. Only the digest of a
repaired conversation has to read its texts in one task, as a stream.

Defined results: null roles and texts are one space; rows of the same turn are taken in
the order of role and text digest, null turns first; null is a conversation id like any other.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import row_key, stored

#: States: nothing yet, and after a turn of system, user and assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that follows when a turn of user or assistant is added.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
GOALS = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
LEGAL = {"su", "ua", "au"}
#: Steps that one agenda works on.
TOGETHER = 32

BLANK = r"^[\x20\x09-\x0D]*$"
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*$"

Ways = tuple[tuple[int, int, int, str], ...]  # from, to, cost, audit


@functools.cache
def row_ways(initial: str, fault: str) -> Ways:
    """The ways to repair one row; ``fault`` is ``b`` (blank), ``d`` (duplicate), ``t`` (truncated) or empty."""
    ways = [(state, state, DELETE, "D") for state in range(4)]
    if fault not in ("b", "d"):
        more = TRUNCATED if fault == "t" else 0
        ways += [(state, to, REROLE + more, "R") for state, to in NEXT.items()]
        ways += [(state, to, more, "K") for state, to in NEXT.items() if initial == (" ", " ", "u", "a")[to]]
        if initial == "s":
            ways.append((START, SYSTEM, more, "K"))
    return tuple(ways)


def lightest(steps: Sequence[Ways], start: int, goals: tuple[int, ...] = ()) -> dict[int, tuple[int, str]]:
    """Least (cost, audit) from ``start`` to each state behind all steps; with goals, only the first one reached."""
    agenda = [(0, "", 0, start)]
    final, reached = set(), {}
    while agenda:
        cost, audit, at, state = heapq.heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(steps):
            reached[state] = cost, audit
            if state in goals:
                return {state: (cost, audit)}
        else:
            for before, to, more, edits in steps[at]:
                if before == state and (at + 1, to) not in final:
                    heapq.heappush(agenda, (cost + more, audit + edits, at + 1, to))
        heapq.heappush(agenda, (cost + INSERT, audit + "I", at, NEXT[state]))
    return reached


@functools.lru_cache(100_000)
def _joined(steps: tuple[Ways, ...]) -> Ways:
    return tuple((start, to, *weight) for start in range(4) for to, weight in lightest(steps, start).items())


def join_steps(steps: Sequence[Ways]) -> Ways:
    """The lightest ways through many steps, from each state to each state."""
    steps = list(steps)
    while len(steps) > 1:
        steps = [_joined(tuple(steps[i:i + TOGETHER])) for i in range(0, len(steps), TOGETHER)]
    return _joined(tuple(steps))


def prepared(turns: DataFrame) -> DataFrame:
    """The columns this module works on; ``digest`` stands for the text in sorts and groups."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return turns.select("conv_id", "turn", blank("role").alias("role"), F.md5(blank("text")).alias("digest"), blank("text").alias("text"))


def with_faults(rows: DataFrame) -> DataFrame:
    """Different rows with their number of ``copies`` and first ``fault``; a text repeated in its role is a duplicate."""
    fault = F.when(F.col("text").rlike(BLANK), "b").when(F.col("text").rlike(CUT_OFF), "t").otherwise("")
    rows = stored(rows.groupBy("conv_id", "turn", "role", "digest", fault.alias("fault")).agg(F.count("*").alias("copies"))
                  .withColumn("said", row_key(F.col("conv_id"), F.col("role"), F.col("digest"))))
    place = F.struct(F.col("turn").isNotNull().alias("known"), F.col("turn").alias("turn"))
    firsts = rows.groupBy("said").agg(F.min(place).alias("first"))
    later = (F.col("fault") != "b") & ~place.eqNullSafe(F.col("first"))
    return rows.join(firsts, "said").withColumn("fault", F.when(later, "d").otherwise(F.col("fault"))).drop("said", "first")


PART = ("conv_id {}, part int, opening string, closing string, illegal long, blank long, duplicate long, truncated long, "
        "low long, high long, turns long, ways array<struct<start:int,end:int,cost:long,audit:string>>")


def parts(rows: DataFrame) -> DataFrame:
    """What each task finds in its part of a conversation, and the ways to repair that part."""
    schema = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    names = [c.split()[0] for c in PART.split(", ")]
    counts = [pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 7, pa.list_(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out, kind = TaskContext.get().partitionId(), [], pa.int64()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [kind, *counts])], names)

        def read_rows() -> Iterator[tuple]:
            nonlocal kind
            for b in batches:
                kind = b.schema.field(0).type
                yield from zip(*(c.to_pylist() for c in b.columns))

        for conv, own in itertools.groupby(read_rows(), lambda r: r[0]):
            steps: list[Ways] = []
            faults, illegal, opening, closing = {"b": 0, "d": 0, "t": 0, "": 0}, 0, None, ""
            low = high = None
            different = 0
            for _, turn, role, fault, copies in own:
                initial = role[:1]
                if opening is None:
                    opening = initial
                else:
                    illegal += closing + initial not in LEGAL
                closing = initial
                illegal += copies - 1  # no role may follow itself
                again = "b" if fault == "b" else "d"
                faults[fault] += 1
                faults[again] += copies - 1
                steps.append(row_ways(initial, fault))
                if copies > 1:
                    steps.append(tuple((s, s, DELETE * (copies - 1), "D" * (copies - 1)) for s in range(4)))
                if turn is not None and turn != high:
                    low, high, different = turn if low is None else low, turn, different + 1
            ways = [dict(zip(("start", "end", "cost", "audit"), w)) for w in join_steps(steps)]
            out.append((conv, part, opening, closing, illegal, faults["b"], faults["d"], faults["t"], low, high, different, ways))
            if len(out) == 1000:
                yield batch()
                out.clear()
        if out:
            yield batch()

    order = ["conv_id", "turn", "role", "digest"]
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", F.col("turn").cast("long"), "role", "fault", "copies").mapInArrow(run, PART.format(kind)))


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each conversation its faults (``REPORT``) and the ``audit`` of its cheapest repair."""
    found = parts(with_faults(prepared(turns)))
    kind = found.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own in batch.column(1).to_pylist():
                steps = [tuple(tuple(w.values()) for w in p["ways"]) for p in own]
                (cost, audit), = lightest(steps, START, GOALS).values()
                sums = [sum(p[c] for p in own) for c in ("blank", "duplicate", "truncated", "illegal")]
                sums[3] += sum(a["closing"] + b["opening"] not in LEGAL for a, b in itertools.pairwise(own))
                turned = [p for p in own if p["low"] is not None]
                # a turn whose rows lie in two parts is one turn
                different = sum(p["turns"] for p in turned) - sum(a["high"] == b["low"] for a, b in itertools.pairwise(turned))
                gaps = turned[-1]["high"] - turned[0]["low"] + 1 - different if turned else 0
                out.append((gaps, *sums, cost, audit))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [*[pa.int64()] * 6, pa.string()])] if out else [
                pa.array([], t) for t in [*[pa.int64()] * 6, pa.string()]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *REPORT, "audit"])

    held = F.struct(*[c for c in found.columns if c != "conv_id"])
    whole = found.groupBy("conv_id").agg(F.array_sort(F.collect_list(held)).alias("parts"))  # one for each task at most
    return whole.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in REPORT) + ", audit string")


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, position, role, text), in order within each partition."""
    rows = prepared(turns)
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "is_row", "turn", "role", "digest"]
    both = rows.withColumn("is_row", F.lit(True)).unionByName(plans.select(
        "conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"),
        F.col("audit").alias("text"), F.lit(False).alias("is_row")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position = None, "", 0, START, 0
        for batch in batches:
            out = []

            def add(role: str, text: str) -> None:
                nonlocal state, position
                out.append((conv, position, role, text))
                state, position = SYSTEM if role[:1] == "s" else NEXT[state], position + 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    add("assistant" if state == USER else "user", "")
                    at += 1

            for own, is_row, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_row:  # a new conversation begins with its plan
                    conv, audit, at, state, position = own, text, 0, START, 0
                    insert()
                    continue
                edit, at = audit[at], at + 1
                if edit != "D":
                    add(role if edit == "K" else "assistant" if state == USER else "user", text)
                insert()
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()])],
                    ["conv_id", "position", "role", "text"])

    return (both.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "is_row", "role", "text")
            .mapInArrow(run, f"conv_id {kind}, position long, role string, text string"))


def text_digests(rows: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation's ``role:text`` lines, for rows as ``repaired`` returns them."""
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest, last = None, None, None
        for batch in batches:
            done = []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if digest:
                        done.append((held, digest.hexdigest()))
                    held, digest = conv, hashlib.sha256()
                digest.update((f"\n{role}:{text}" if position else f"{role}:{text}").encode())
            last = batch.schema.field(0).type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), [last, pa.string()])], ["conv_id", "repaired_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([held], last), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    return rows.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cost, audit and digest of every repaired conversation; those named in ``conversations`` appear without rows too."""
    plans = stored(repair_plans(turns))
    digests = text_digests(repaired(turns, plans.select("conv_id", "audit")))
    # sums and maxima of one row each join the three tables on ids that may be null
    rows = plans.withColumn("repaired_sha256", F.lit(None).cast("string")).unionByName(digests, allowMissingColumns=True)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in REPORT], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
