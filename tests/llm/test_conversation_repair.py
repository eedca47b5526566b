"""Cheapest repairs against all edits, and conversations split over many tasks."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import conversation_repair as repair

# all turns below are made up for the test
TEXTS = ["Fine.", "Why?", "cut off", " ", "", "Yes!\n", None]


def order(row):
    turn, role, text = row
    return (turn is not None, turn or 0, role or " ", hashlib.md5((" " if text is None else text).encode()).hexdigest())


def expected(rows):
    """Faults and repair of one conversation, by trying all edits."""
    rows = [(t, role or " ", " " if text is None else text) for t, role, text in sorted(rows, key=order)]
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = text.strip(" \t\n\v\f\r")
        faults.append("b" if not seen else "d" if (role, text) in [r[1:] for r in rows[:i]] else "t" if seen[-1] not in ".!?" else "")
    inserts = [x for n in range(3) for x in itertools.product(["user", "assistant"], repeat=n)]
    best = None
    for edits in itertools.product("KUAD", repeat=len(rows)):
        if any(f in ("b", "d") and e != "D" for f, e in zip(faults, edits)):
            continue
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            out, audit, cost = [], "", 0
            for i, new in enumerate(added):
                out += [(r, "") for r in new]
                audit, cost = audit + "I" * len(new), cost + 5 * len(new)
                if i < len(rows) and edits[i] == "D":
                    audit, cost = audit + "D", cost + 2
                elif i < len(rows):
                    out.append(({"K": rows[i][1], "U": "user", "A": "assistant"}[edits[i]], rows[i][2]))
                    audit, cost = audit + "RK"[edits[i] == "K"], cost + (edits[i] != "K") + 5 * (faults[i] == "t")
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, *best)


def test_repairs_equal_all_edits(spark):
    rng = random.Random(4)
    talks = {None: [(0, "user", "Fine."), (None, None, None)], 900: [(1, "user", "Same.")] * 3}
    for conv in range(60):
        talks[conv] = [(rng.choice([None, 0, 1, 2, 7]), rng.choice(["user", "assistant", "system", "tool", None]), rng.choice(TEXTS))
                       for _ in range(rng.randrange(1, 4))]
    rows = [(conv, *row, "x") for conv, own in talks.items() for row in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(5)
    ids = spark.createDataFrame([(1000,), (None,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair.repair_report(turns, ids).collect()}
    want = {conv: expected(own) for conv, own in talks.items()}
    assert got == want | {1000: (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())}
    assert repair.repair_report(turns.limit(0)).count() == 0


@pytest.fixture
def small_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_a_conversation_over_many_tasks_is_repaired_as_one(spark, small_tasks):
    rng = random.Random(8)
    rows = [(7, i // 2 * 3, rng.choice(["user", "assistant"]), rng.choice([f"Turn {i}.", f"turn {i}", "Again."])) for i in range(3000)]
    rows += [(8, 1, "user", "Same.")] * 500
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    plans = {r["conv_id"]: r for r in repair.repair_plans(turns).collect()}
    assert repair.parts(repair.with_faults(repair.prepared(turns))).groupBy("conv_id").count().agg(F.max("count")).first()[0] > 1
    own = sorted((r[1:] for r in rows if r[0] == 7), key=order)
    seen, steps = set(), []
    for _, role, text in own:
        steps.append(repair.row_ways(role[0], "d" if (role, text) in seen else "" if text[-1] == "." else "t"))
        seen.add((role, text))
    # a plain table of the lightest way to each state
    best = {repair.START: (0, "")}
    for step in [(), *steps]:
        found = {}
        for a, b, cost, edits in step or [(s, s, 0, "") for s in range(4)]:
            if a in best:
                found[b] = min(found.get(b, (9e9, "")), (best[a][0] + cost, best[a][1] + edits))
        for _ in range(3):
            for a in list(found):
                b = repair.NEXT[a]
                found[b] = min(found.get(b, (9e9, "")), (found[a][0] + 5, found[a][1] + "I"))
        best = found
    assert (plans[7]["cost"], plans[7]["audit"]) == min(best[s] for s in repair.GOALS if s in best)
    assert plans[7]["gaps"] == 1499 * 3 + 1 - 1500
    assert (plans[8]["duplicate"], plans[8]["illegal"], plans[8]["cost"]) == (499, 499, 499 * 2 + 2)
