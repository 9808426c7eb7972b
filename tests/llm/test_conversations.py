"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

from tillbook.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, at string"


def every_repair(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the best repair, by trying all; turns are (role, text, fault)."""
    best = {("", ""): (0, ())}  # (role initials, edits) -> cost, lines

    def inserted(ways):
        out = dict(ways)
        for _ in range(2):
            for (roles, edits), (cost, lines) in list(out.items()):
                role = "assistant" if roles.endswith("u") else "user"
                out.setdefault((roles + role[0], edits + "I"), (cost + 3, (*lines, role + ":")))
        return out
    for role, text, fault in turns:
        ways = {}
        for (roles, edits), (cost, lines) in inserted(best).items():
            ways[roles, edits + "D"] = (cost + 4, lines)
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                    ways[roles + role[0], edits + "K"] = (cost + more, (*lines, f"{role}:{text}"))
                new = "assistant" if roles.endswith("u") else "user"
                ways[roles + new[0], edits + "R"] = (cost + more + 3, (*lines, f"{new}:{text}"))
        # A way that costs 12 more than another can't win any more.
        least = min(cost for cost, _ in ways.values())
        best = {way: found for way, found in ways.items() if found[0] <= least + 12}
    cost, edits, lines = min((cost, edits, lines) for (roles, edits), (cost, lines) in inserted(best).items()
                             if re.fullmatch("(s?(ua)+)?", roles))
    return cost, edits, list(lines)


def fault(role, text, seen) -> str | None:
    visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
    return ("blank" if not visible else "duplicate" if (role, text) in seen
            else None if visible[-1] in ".!?" else "truncated")


def test_repairs_equal_an_exhaustive_search(spark):
    pick = random.Random(6)
    roles = ["user", "assistant", "system", "tool", " ", "", None]
    texts = ["Yes.", "No!", "So?\n", "and then", "", " \t", None, "cut \u0085", "End.\u0085"]
    rows = [(conv, pick.choice([None, *range(6)]), pick.choices(roles, [9, 9, 4, 1, 1, 1, 1])[0],
             pick.choice(texts) if pick.random() < 0.4 else f"Turn {pick.random()}{pick.choice(['.', '?', ''])}", "clash")
            for conv in [None, *range(150)] for _ in range(pick.randint(1, 6))]
    whole = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        whole[conv].append((turn, role, text))
    found = {r.conv_id: r for r in conversations.report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == whole.keys()
    for conv, turns in whole.items():
        turns.sort(key=lambda t: [(v is not None, v) for v in t])
        seen, checked = set(), []
        for _, role, text in turns:
            checked.append((role, text, fault(role, text, seen)))
            seen.add((role, text))
        cost, edits, lines = every_repair(checked)
        row, numbers = found[conv], {t for t, _, _ in turns if t is not None}
        assert (row.cost, row.audit) == (cost, edits), checked
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(f == k for _, _, f in checked)
                                                            for k in ("blank", "duplicate", "truncated")]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum((a or "")[:1] + (b or "")[:1] not in ("su", "ua", "au")
                                  for (_, a, _), (_, b, _) in pairwise(turns))


def test_long_conversations():
    """Cost and form hold where the halves are many, and repeated halves give the same edits."""
    pick = random.Random(7)
    turns = "".join(pick.choices("suaoUAx", [1, 40, 40, 1, 2, 2, 3], k=20000))
    edits = conversations.cheapest_edits(turns)
    assert len(edits.replace("I", "")) == len(turns)
    at, roles = 0, ""
    for edit in edits:
        at += edit != "I"
        roles += turns[at - 1].lower() if edit == "K" else "" if edit == "D" else "au"[roles[-1:] != "u"]
    assert re.fullmatch("(s?(ua)+)?", roles)
    assert conversations.cheapest_edits("ua" * 5000) == "K" * 10000


def test_no_turns(spark):
    assert conversations.report(spark.createDataFrame([], SCHEMA)).count() == 0
