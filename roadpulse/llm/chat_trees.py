"""Pack conversations into prefix trees so that shared leading turns are trained on only once.

Sorting conversations by their turn sequence gives the depth-first order of a global prefix tree.
Range partitioning on that order avoids skew, even if a third of all conversations share a system
prompt. Each task then splits its partition into trees of bounded size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import chat_template
from roadpulse.llm.batches import map_records
from roadpulse.llm.bpe import BytePairCodec
from roadpulse.llm.chat_template import Turn
from roadpulse.llm.columns import coalesce_empty

PREFIX_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_weights array<int>,
    nodes array<struct<
        start: int, stop: int, parent: int, ancestors: array<struct<start: int, stop: int>>
    >>,
    conversations array<struct<conv_id: long, node: int>>
"""
_DECODED_CONVERSATION_SCHEMA = """
    conv_id long, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""
TRAINED_ROLE = "assistant"
_ENCODE_BATCH_CHARS = 1 << 19


def build_prefix_trees(
    turns_df: DataFrame,
    codec: BytePairCodec,
    max_tokens: int = 8192,
    max_conversations: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    - ``token_ids``: the tokens of each distinct turn, in depth-first order. The template's control
      strings use the three IDs following the vocabulary.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_weights``: the number of conversations sharing the token for assistant text, else 0.
    - ``nodes``: one per turn, with its token range ``[start, stop)`` and ``parent`` (-1 at the
      root). A token attends to the ``ancestors`` intervals and causally within its own node.
    - ``conversations``: the final node of each conversation.

    A tree is flushed at ``max_tokens`` or ``max_conversations``, and the next one repeats the
    shared prefix. A conversation over the token limit is never truncated; it gets its own tree,
    shared only with its duplicates.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept as
    repeated turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input produces no trees.
    """
    message_cols = (
        coalesce_empty("role").alias("role"),
        coalesce_empty("text").alias("text"),
    )
    sortable_turn = F.struct(
        F.isnull("turn").alias("unnumbered"), "turn", *message_cols
    )
    sorted_turns = F.sort_array(F.collect_list(sortable_turn))
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    by_conversation = turns_df.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    conversations_df = by_conversation.agg(messages.alias("turns"))
    # Hashes are only used to co-locate equal turns; prefix sharing compares the actual text.
    sorted_df = (
        conversations_df.withColumn(
            "path", F.transform("turns", lambda turn: F.xxhash64(turn))
        )
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    build_trees = partial(
        _build_tree_records,
        codec=codec,
        max_tokens=max_tokens,
        max_conversations=max_conversations,
    )
    return map_records(
        sorted_df.select("conv_id", "turns"), build_trees, PREFIX_TREE_SCHEMA
    )


def decode_conversations(trees: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``,
    the unescaped text covered by the loss mask.
    """
    tokens = [
        *codec.tokens,
        *(control.encode() for control in chat_template.CONTROL_STRINGS),
    ]
    return map_records(
        trees,
        partial(_decode_tree_records, tokens=tokens),
        _DECODED_CONVERSATION_SCHEMA,
    )


class _EncodedTurn(NamedTuple):
    turn: Turn
    token_ids: np.ndarray
    is_trained: np.ndarray


@dataclass
class _Node:
    turn: Turn
    token_ids: np.ndarray
    is_trained: np.ndarray
    # Offset of the node's first token in the tree (start) and in its conversations (position).
    start: int
    position: int
    parent: int
    ancestors: list[tuple[int, int]]
    conversations: int = 0

    @property
    def stop(self) -> int:
        return self.start + len(self.token_ids)

    def visible(self) -> list[tuple[int, int]]:
        """Return the token intervals of this node and its ancestors, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.stop)]
        return [*self.ancestors, (self.start, self.stop)]


class _PrefixTree:
    """A prefix tree whose conversations must be added in depth-first order."""

    def __init__(self) -> None:
        self.nodes: list[_Node] = []
        self.ends: list[tuple[int | None, int]] = []
        self._branch: list[int] = []

    @property
    def size(self) -> int:
        return self.nodes[-1].stop if self.nodes else 0

    def shared_turns(self, turns: Sequence[_EncodedTurn]) -> int:
        """Count the leading turns shared with the most recently added conversation."""
        for depth, (node_index, encoded) in enumerate(zip(self._branch, turns)):
            if self.nodes[node_index].turn != encoded.turn:
                return depth
        return min(len(self._branch), len(turns))

    def add(
        self, conv_id: int | None, prefix_len: int, new_turns: Iterable[_EncodedTurn]
    ) -> None:
        """Add a conversation that diverges from the previous one after ``prefix_len`` turns."""
        del self._branch[prefix_len:]
        for encoded in new_turns:
            position, parent, ancestors = 0, -1, []
            if self._branch:
                parent_node = self.nodes[parent := self._branch[-1]]
                position = parent_node.position + len(parent_node.token_ids)
                ancestors = parent_node.visible()
            self._branch.append(len(self.nodes))
            self.nodes.append(_Node(*encoded, self.size, position, parent, ancestors))
        for node_index in self._branch:
            self.nodes[node_index].conversations += 1
        self.ends.append((conv_id, self._branch[-1]))

    def record(self) -> dict:
        nodes = self.nodes
        positions = [node.position + np.arange(len(node.token_ids)) for node in nodes]
        weights = [node.is_trained * node.conversations for node in nodes]
        return {
            "token_ids": np.concatenate(
                [node.token_ids for node in nodes], dtype=np.int32
            ),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_weights": np.concatenate(weights, dtype=np.int32),
            "nodes": [
                (node.start, node.stop, node.parent, node.ancestors) for node in nodes
            ],
            "conversations": self.ends,
        }


def _build_tree_records(
    conversations: Iterable[dict],
    codec: BytePairCodec,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    tree = _PrefixTree()
    for conv_id, turns in _encode_conversations(conversations, codec):
        prefix_len = tree.shared_turns(turns)
        num_new_tokens = sum(len(turn.token_ids) for turn in turns[prefix_len:])
        exceeds_max_tokens = num_new_tokens and tree.size + num_new_tokens > max_tokens
        if tree.ends and (
            not prefix_len or exceeds_max_tokens or len(tree.ends) >= max_conversations
        ):
            yield tree.record()
            tree, prefix_len = _PrefixTree(), 0
        tree.add(conv_id, prefix_len, turns[prefix_len:])
    if tree.ends:
        yield tree.record()


def _encode_conversations(
    conversations: Iterable[dict], codec: BytePairCodec
) -> Iterator[tuple[int | None, list[_EncodedTurn]]]:
    """Yield each conversation's ID and encoded turns, encoding distinct turns once per batch."""
    encode_texts = codec.encoder()
    turn_start, text_start, turn_end = (
        len(codec.tokens) + np.arange(3, dtype=np.int32)[:, None]
    )

    def apply_template(
        turn: Turn, role_ids: np.ndarray, text_ids: np.ndarray
    ) -> _EncodedTurn:
        token_ids = np.concatenate(
            [turn_start, role_ids, text_start, text_ids, turn_end]
        )
        is_trained = np.zeros(len(token_ids), dtype=bool)
        is_trained[len(role_ids) + 2 : -1] = turn[0] == TRAINED_ROLE
        return _EncodedTurn(turn, token_ids, is_trained)

    for batch in _batch_conversations(conversations):
        distinct_turns = dict.fromkeys(turn for _, turns in batch for turn in turns)
        parts = dict.fromkeys(part for turn in distinct_turns for part in turn)
        id_lists = encode_texts([*map(chat_template.escape, parts)])
        flat_ids, spans = id_lists.values.to_numpy(), pairwise(
            id_lists.offsets.to_numpy().tolist()
        )
        ids_by_part = {
            part: flat_ids[start:stop] for part, (start, stop) in zip(parts, spans)
        }
        encoded_turns = {
            turn: apply_template(turn, *map(ids_by_part.get, turn))
            for turn in distinct_turns
        }
        yield from (
            (conv_id, [*map(encoded_turns.get, turns)]) for conv_id, turns in batch
        )


def _batch_conversations(
    conversations: Iterable[dict],
) -> Iterator[list[tuple[int | None, list[Turn]]]]:
    batch, num_chars = [], 0
    for conversation in conversations:
        turns = [(turn["role"], turn["text"]) for turn in conversation["turns"]]
        batch.append((conversation["conv_id"], turns))
        num_chars += sum(len(role) + len(text) + 1 for role, text in turns)
        if num_chars >= _ENCODE_BATCH_CHARS:
            yield batch
            batch, num_chars = [], 0
    yield batch


def _decode_tree_records(
    trees: Iterable[dict], tokens: Sequence[bytes]
) -> Iterator[dict]:
    def decode_ids(ids: np.ndarray) -> str:
        return b"".join([tokens[token_id] for token_id in ids.tolist()]).decode()

    for tree in trees:
        token_ids = tree["token_ids"]
        weights = tree["loss_weights"]
        for conversation in tree["conversations"]:
            last_node = tree["nodes"][conversation["node"]]
            spans = [
                np.arange(span["start"], span["stop"])
                for span in (*last_node["ancestors"], last_node)
            ]
            attended_indices = np.concatenate(spans)
            ids = token_ids[attended_indices]
            mask_boundaries = np.flatnonzero(
                np.diff(weights[attended_indices] > 0, prepend=False, append=False)
            )
            loss_segments = (
                decode_ids(ids[start:stop])
                for start, stop in mask_boundaries.reshape(-1, 2)
            )
            formatted = decode_ids(ids)
            yield {
                "conv_id": conversation["conv_id"],
                "formatted": formatted,
                "turns": chat_template.parse(formatted),
                "loss_text": "".join(map(chat_template.unescape, loss_segments)),
            }
