"""The conversation trie against one built from dictionaries. All turns are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendlens.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for number in sorted(conversations):
        turns = tuple(conversations[number])
        ends[turns].append(str(number))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(number)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node])
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]].append(node)
        digest = sha256(",".join(ends[node]).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def found(spark, conversations, ids=None):
    rows = [(number, place, *turn) for number, turns in conversations.items() for place, turn in enumerate(turns)]
    listed = spark.createDataFrame([(number,) for number in conversations], "conv_id long")
    return sorted(map(tuple, conversation_trie(spark.createDataFrame(rows, TURNS), listed).collect()), key=str)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 3000), st.lists(st.tuples(st.sampled_from(["user", ""]), st.sampled_from(["", "a", "éa", "b"])), max_size=5), min_size=1, max_size=25))
def test_equals_a_trie_of_dictionaries(spark, conversations):
    assert found(spark, conversations) == expected(conversations)


def test_many_copies_and_a_long_conversation(spark):
    greeting = ("user", "hello")
    long = [greeting] + [("user", str(turn)) for turn in range(600)]
    conversations = {number: [greeting] for number in range(3000)} | {5000: long, 5001: long[:300], 5002: long}
    assert found(spark, conversations) == expected(conversations)


def test_crowded_parent(spark):
    conversations = {number: [("system", "rules"), ("user", str(number))] for number in range(2500)}
    assert found(spark, conversations) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "7 AS depth", "'x' AS conversations")
    want = expected({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]})
    assert sorted(map(tuple, conversation_trie(turns).collect()), key=str) == want


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
