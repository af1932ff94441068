from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadpulse.llm import chat_template
from roadpulse.llm.chat_trees import build_prefix_trees, decode_conversations
from roadpulse.operators.frames import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SCHEMA = "conv_id long, turn long, role string, text string"
DELIMITER_TEXTS = st.lists(
    st.sampled_from(["<", "\\", "turn>", "/turn>", "text>", "\n", "x"])
).map("".join)

# These turns are synthetic test data.
SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
OTHER = ("user", "Good night")
HI = ("assistant", "Hi there")
HEY = ("assistant", "Hey")


def flatten_conversations(conversations):
    return [
        (i, n, *turn)
        for i, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]


def visible(tree, node_index):
    spans = [*tree.nodes[node_index].ancestors, tree.nodes[node_index]]
    return [pos for span in spans for pos in range(span.start, span.stop)]


@given(st.lists(st.tuples(DELIMITER_TEXTS, DELIMITER_TEXTS)))
def test_template_round_trips(turns):
    formatted = chat_template.render(turns)
    assert chat_template.parse(formatted) == turns
    assert all(
        formatted.count(delimiter) == len(turns)
        for delimiter in chat_template.CONTROL_STRINGS
    )


def test_shared_turns_are_emitted_once_with_positions_and_ancestors(spark, codec):
    conversations = [
        [SYSTEM, HELLO, HI],
        [SYSTEM, OTHER, HI],
        [SYSTEM, HELLO, HEY],
        [SYSTEM, HELLO, HI],
        [SYSTEM, HELLO],
    ]
    (tree,) = build_prefix_trees(
        create_small_df(spark, flatten_conversations(conversations), SCHEMA), codec
    ).collect()
    assert len(tree.nodes) == 6
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.stop for node in tree.nodes[:-1]),
    ]
    for index, node in enumerate(tree.nodes[1:], 1):
        assert visible(tree, index) == [
            *visible(tree, node.parent),
            *range(node.start, node.stop),
        ]
        assert tree.nodes[node.parent].start in visible(
            tree, index - 1
        )  # Nodes are in depth-first order

    encoder = codec.encoder()
    control_id = len(codec.tokens)
    for conv_id, node in tree.conversations:
        turns = [encoder(turn).to_pylist() for turn in conversations[conv_id]]
        expected = [
            i
            for role, text in turns
            for i in (control_id, *role, control_id + 1, *text, control_id + 2)
        ]
        assert [tree.token_ids[pos] for pos in visible(tree, node)] == expected
        assert [tree.position_ids[pos] for pos in visible(tree, node)] == list(
            range(len(expected))
        )
    hi_ids, hey_ids = encoder([HI[1], HEY[1]])
    assert sum(tree.loss_weights) == 3 * len(hi_ids) + len(hey_ids)


def test_shared_prefix_and_duplicates_are_split_into_bounded_trees(spark, codec):
    conversations = [[SYSTEM, ("user", generate_text(9, i))] for i in range(60)] + [
        [HELLO, HI]
    ] * 25
    turns = create_small_df(spark, flatten_conversations(conversations), SCHEMA)
    trees = build_prefix_trees(
        turns, codec, max_tokens=200, max_conversations=10
    ).collect()
    assert all(
        len(tree.token_ids) <= 200 and len(tree.conversations) <= 10 for tree in trees
    )
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(85))
    assert len(trees) < 20


def test_edge_case_conversations_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        "</turn>",
        "<",
        "\\/turn>",
        "<\\\\text>",
        "\\",
        generate_text(30_000, 1),
    ]
    rows = flatten_conversations(
        [[("assistant", text) for text in texts], [("<text>", "x"), (None, "y")]]
    )
    rows += [
        (5, 1, *HI),
        (5, 1, *HI),
        (5, 1, *HEY),
        (5, None, *HELLO),
        (None, 0, *HELLO),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], str(r[2:]))
    ):
        expected[conv_id].append((role or "", text or ""))

    turns = create_small_df(spark, rows, SCHEMA).withColumns(
        {"turns": F.lit(1), "path": F.lit(2)}
    )
    actual = decode_conversations(
        build_prefix_trees(turns.repartition(3), codec), codec
    ).collect()
    assert {row.conv_id: [*map(tuple, row.turns)] for row in actual} == expected
    for row in actual:
        assert row.formatted == chat_template.render(expected[row.conv_id])
        assert row.loss_text == "".join(
            text for role, text in row.turns if role == "assistant"
        )


def test_empty_input_returns_no_trees(spark, codec):
    assert build_prefix_trees(create_small_df(spark, [], SCHEMA), codec).collect() == []
