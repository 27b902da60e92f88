"""Conversation repair against a search through all edits, on turns made up for the test."""

import hashlib
import random
import re
from functools import cache

from mostrador.llm import conversations as C

ORDER = re.compile("(s?(ua)+)?")
SPACE = " \t\n\x0b\x0c\r"


def rows_in_order(rows):
    """Turns with their first fault, ordered as the operator orders them."""
    out, seen = [], set()
    clean = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    for turn, role, text in sorted(clean, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode())):
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def cheapest(rows):
    """Least (cost, edits, repaired turns) over all sequences of edits, with up to two inserted turns in a row."""
    @cache
    def rest(i, roles, inserted):
        # Of the roles so far only the end matters: nothing, s, or a user with or without an answer.
        options = [(0, "", ())] if i == len(rows) and ORDER.fullmatch(roles) else []

        def follow(cost, edit, turn, j, inserted=0):
            role = turn[0][:1] if turn else ""
            if (not turn or role) and re.fullmatch("s?(ua)*u?", roles + role):
                after = roles + role if len(roles + role) < 3 else (roles + role)[-2:].replace("au", "u")
                more = rest(j, after, inserted)
                if more:
                    options.append((cost + more[0], edit + more[1], (turn, *more[2]) if turn else more[2]))

        if i < len(rows):
            _, role, text, fault = rows[i]
            follow(2, "D", None, i + 1)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                follow(more, "K", (role, text), i + 1)
                for new in ("user", "assistant"):
                    follow(1 + more, "R", (new, text), i + 1)
        for new in ("user", "assistant") if inserted < 2 else ():
            follow(5, "I", (new, ""), i, inserted + 1)
        return min(options, default=None)

    return rest(0, "", 0)


def expected(rows):
    rows = rows_in_order(rows)
    turns = [r[0] for r in rows if r[0] is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, audit, repaired = cheapest(rows)
    count = lambda fault: sum(r[3] == fault for r in rows)
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, count("blank"), count("duplicate"), count("truncated"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", " ", None, "\n\x0b", "Fine. ", "é", "x.\n"]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None, "User"]
    talks = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for i in range(300)}
    talks |= {2 ** 62 + 1: [(5, "user", "A."), (2 ** 61, "assistant", "B.")], None: [(1, "user", "A.")]}
    rows = [(i, t, r, x, "more") for i, talk in talks.items() for t, r, x in talk]
    got = C.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(3))
    got = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert got == {i: expected(talk) for i, talk in talks.items()}


def test_a_long_conversation_leaves_memory_as_it_is_read(spark):
    parser, given, most = C.Parser(), [], 0
    for i in range(20_000):
        fault = "blank" if i % 50 == 7 else "truncated" if i % 90 == 8 else None
        given += parser.read(C.Turn(i, "user" if i % 2 or i % 70 == 0 else "assistant", "Yes.", fault))
        most = max(most, len(parser.waiting))
    given += parser.close()
    assert most <= 2 * C.SETTLE and [g[3] for g in given if g[1] != "I"] == list(range(20_000))
    assert ORDER.fullmatch("".join(g[5][0] for g in given if g[5]))
    assert [g[0] for g in given] == list(range(len(given)))


def test_repaired_turns_say_what_was_done(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", ""), (2, 1, "assistant", "A.")]
    out = C.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["conv_id"], r["edit"], r["fault"], r["role"], r["cost"]) for r in sorted(out, key=lambda r: (r["conv_id"], r["place"]))] == [
        (1, "K", None, "user", 0), (1, "R", None, "assistant", 1), (1, "D", "duplicate", None, 2), (1, "D", "blank", None, 2),
        (2, "D", None, None, 2)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.repair_reports(none).count() == 0 and C.repair_conversations(none).count() == 0
