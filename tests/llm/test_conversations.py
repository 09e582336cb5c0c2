"""Conversation repair against trying all edits. All chat turns here are made up for the tests."""

import functools
import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from lotlens.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, place string"
#: What may be said in each state of a repaired conversation.
SAY = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def brute_force(codes: str) -> tuple[int, str]:
    """Least cost, then least audit, over all edits of a row string as the search takes it."""

    @functools.cache
    def best(i, state, inserted):
        ways = [(0, "")] if i == len(codes) and state in ("", "a") else []
        for role in "ua":
            if inserted < 2 and (state, role) in SAY:
                ways.append((2, "I", best(i, SAY[state, role], inserted + 1)))
        if i < len(codes):
            ways.append((3, "D", best(i + 1, state, 0)))
            role, flaw = codes[i].lower(), codes[i].isupper()
            if role != "x":
                if (state, role) in SAY:
                    ways.append((flaw, "K", best(i + 1, SAY[state, role], 0)))
                for other in "ua":
                    if (state, other) in SAY:
                        ways.append((2 + flaw, "R", best(i + 1, SAY[state, other], 0)))
        ways = [w if len(w) == 2 else (w[0] + w[2][0], w[1] + w[2][1]) for w in ways if len(w) == 2 or w[2]]
        return min(ways, default=None)

    return best(0, "", 0)


def initials(trace: str) -> str:
    return trace.replace(" ", "").translate(str.maketrans("ijua", "IIRR"))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="suaoSUAOx", max_size=12))
def test_edits_are_the_cheapest_and_least(codes):
    assert initials(c.trace(codes, c.END, c.START)[0]) == brute_force(codes)[1]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="suaUAx", min_size=1, max_size=60), st.sampled_from(["0420", "2031", "0000", "4020"]))
def test_a_later_run_finds_what_a_full_one_does(codes, after):
    guessed = c.fit_backward(codes, c.END, None, None)
    assert c.fit_backward(codes, after, c.END, guessed) == c.fit_backward(codes, after, None, None)


def test_report_and_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Hi there", ""), (1, 2, "assistant", "Hello.", ""), (1, 2, "assistant", "Hello.", ""), (1, 5, "user", "Bye.", ""),
        (2, 0, "assistant", " \t", ""), (None, None, None, None, "x"), (3, 1, "narrator", "Once.", ""), (3, None, "user", "é!", "")]
    report, turns = c.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 6, "KKKDKI"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 1, 2, "KR")}
    said = {}
    for r in turns.orderBy("place", "step").collect():
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {1: ["system:Be kind.", "user:Hi there", "assistant:Hello.", "user:Bye.", "assistant:"], 3: ["user:é!", "assistant:Once."]}
    digests = {r.conv_id: r.sha256 for r in c.digest_conversations(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in said.items()}


def test_chunks_agree_on_a_long_conversation(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "system", "narrator"]
    rows = [(1, t, roles[t % 2] if rng.random() < 0.8 else rng.choice(roles), rng.choice(["Yes.", "No", "", "Well."]) + f"{t // 3}.", "") for t in range(600)]
    rows += [(2, 7, "user", "Again!", "")] * 500
    turns = spark.createDataFrame(rows, SCHEMA)
    whole, parts = (c.repair_conversations(turns, chunk_bits=bits) for bits in (16, 2))
    assert sorted(whole.report.collect()) == sorted(parts.report.collect())
    assert sorted(c.digest_conversations(whole.turns).collect()) == sorted(c.digest_conversations(parts.turns).collect())
    assert parts.report.where("conv_id = 2").first().audit == "K" + "D" * 499 + "I"


def test_empty_table(spark):
    report, turns = c.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == c.digest_conversations(turns).count() == 0
