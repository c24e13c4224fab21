"""Repair and trie of conversations against plain searches, on made-up turns that span partitions."""

import collections
import random

import pytest

from arbline.llm import prefix_trie, turn_repair
from arbline.llm.ordered import joined_digests

COLUMNS = "conv_id bigint, turn bigint, role string, text string, place string, node string"


@pytest.fixture
def spread(spark):
    """Keep small tables in several partitions, so that conversations cross their borders."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, "true")


def made_up_turns():
    random.seed(8)
    sizes = {1: 400, 2: 3, 3: 1, 4: 60, 5: 9, None: 5} | {i: random.randrange(1, 7) for i in range(10, 60)}
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why?", "Ünï", "x" * 50_000 + "."] + [f"Turn {i}." for i in range(300)]
    rows = []
    for conv, size in sizes.items():
        for turn in range(size):
            role = random.choice(["user", "assistant"] * 4 + ["system", None, "tool"])
            rows.append((conv, turn * random.choice((1, 1, 1, 2)) if turn % 50 else None, role, random.choice(texts), "x", None))
    return rows + [rows[3], rows[3], rows[-1]]


def ordered(spark, rows):
    """Each conversation's turns in the documented order."""
    table = spark.createDataFrame(rows, COLUMNS).selectExpr("conv_id", "turn", "coalesce(role, '') role", "coalesce(text, '') text")
    found = collections.defaultdict(list)
    for r in table.selectExpr("*", "xxhash64(role, text) said").orderBy("conv_id", "turn", "role", "said").collect():
        found[r.conv_id].append((r.turn, r.role, r.text))
    return found


def cheapest(turns):
    """Least cost and its ASCII-least edits, from a table of all states after every turn."""
    follows, fits = {0: 2, 1: 2, 2: 3, 3: 2}, {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}

    def inserted(best):
        best = dict(best)
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                best[follows[state]] = min(best.get(follows[state], (1 << 40, "")), (cost + 5, edits + "I"))
        return best

    best, seen = {0: (0, "")}, set()
    for _, role, text in turns:
        core, after = text.strip(" \t\n\x0b\f\r"), collections.defaultdict(lambda: (1 << 40, ""))
        gone, cut = not core or (role, text) in seen, 5 * (core[-1:] not in (".", "!", "?"))
        seen.add((role, text))
        for state, (cost, edits) in inserted(best).items():
            ways = [(2, "D", state)]
            if not gone:
                ways += [(1 + cut, "R", follows[state])] + [(cut, "K", fits.get((role[:1], state)))] * ((role[:1], state) in fits)
            for price, letter, end in ways:
                after[end] = min(after[end], (cost + price, edits + letter))
        best = after
    return min(way for state, way in inserted(best).items() if state in (0, 3))


def test_repair_equals_a_search_through_all_states(spread):
    rows = made_up_turns()
    edits = turn_repair.repair_turns(spread.createDataFrame(rows, COLUMNS)).checkpoint()
    assert edits.rdd.getNumPartitions() > 2
    report = {r.conv_id: r for r in turn_repair.repair_report(edits).collect()}
    turns = ordered(spread, rows)
    assert report.keys() == turns.keys()
    for conv, found in report.items():
        assert (found.cost, found.audit) == cheapest(turns[conv]), conv
        numbers = {t for t, _, _ in turns[conv] if t is not None}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns[conv], turns[conv][1:])]
        assert found.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
    kept = collections.defaultdict(list)
    for r in edits.where("edit != 'D'").orderBy("place").collect():
        kept[r.conv_id].append(r.role[0])
    assert all("".join(roles).removeprefix("s").replace("ua", "") == "" for roles in kept.values())


def test_trie_equals_one_built_in_memory(spread):
    rows = made_up_turns()
    rows = [r for r in rows if r[0] is not None]
    rows += [(1000 + i, t, "user", f"shared {t}", None, None) for i in range(40) for t in range(i)]  # each begins the next
    rows += [(conv + 2000, *rest) for conv, *rest in rows if conv in (1, 4)]
    turns = {conv: [(r, x) for _, r, x in found] for conv, found in ordered(spread, rows).items()} | {7777: []}
    members = collections.defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    want, leaves, saved = {}, collections.Counter(), collections.Counter()
    children = collections.Counter(node[:-1] for node in members if node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
        want[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), children[node], leaves[node], saved[node])
    every = spread.createDataFrame([(conv,) for conv in turns], "conv_id bigint")
    trie = prefix_trie.prefix_trie(spread.createDataFrame(rows, COLUMNS), every)
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in trie.nodes.collect()}
    assert got == want
    assert trie.ends.count() == len(turns)


def test_conversations_without_turns(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert turn_repair.repair_turns(nothing).count() == 0
    assert [(r.depth, r.n_convs, r.n_leaves) for r in prefix_trie.prefix_trie(nothing).nodes.collect()] == [(0, 0, 1)]


def test_digests_follow_the_order(spark):
    import hashlib
    rows = spark.createDataFrame([(1, 2, "b"), (None, 1, "z"), (1, 10, "c"), (1, 1, "a")], "key bigint, place int, text string")
    assert {r.key: r.sha256 for r in joined_digests(rows, "key", "place", "text", ",").collect()} \
        == {1: hashlib.sha256(b"a,b,c").hexdigest(), None: hashlib.sha256(b"z").hexdigest()}
