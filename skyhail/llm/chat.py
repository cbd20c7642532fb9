"""Format conversations as prefix trees, so that shared leading turns are stored only once.

Sorting conversations by their turns gives a depth-first traversal of their prefix tree. Spark
range-partitions the sort, which avoids skew even if all conversations share a system prompt. A
conversation with a unique first turn forms its own tree and skips the sort. Each partition is then
packed into training sequences. A sequence stores each turn once, along with its position in the
original conversations and the ancestor intervals it may attend to.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    rank,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyhail.llm import chat_template
from skyhail.llm.chat_template import (
    TURN_END,
    TURN_START,
    escape,
    parse_turns,
    unescape,
)
from skyhail.llm.columns import text_or_empty
from skyhail.llm.vocabulary import Vocabulary
from skyhail.operators.joins import lookup_join
from skyhail.operators.lineage import prevent_filter_pushdown, stage

LOSS_ROLE = "assistant"
MAX_SEQUENCE_TOKENS = 16_384
MAX_SEQUENCE_CONVERSATIONS = 1024
ARROW_BATCH_ROWS = 64

SEQUENCE_SCHEMA = """
    tokens array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, stop: int, parent: int, weight: int,
        ancestors: array<struct<start: int, stop: int>>
    >>,
    conversations array<struct<conv_id: long, leaf: int>>
"""


def format_conversations(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    sequence_tokens: int = MAX_SEQUENCE_TOKENS,
    sequence_conversations: int = MAX_SEQUENCE_CONVERSATIONS,
) -> DataFrame:
    """Pack rows of conv_id, turn, role and text into training sequences.

    A sequence has ``tokens`` in depth-first order, their ``position_ids``, and a ``loss_mask`` over
    the assistant's text. Each turn is an entry in ``nodes``: a token span that attends to itself
    and its ``ancestors``, with a ``weight`` that counts the conversations containing it. Each entry
    in ``conversations`` references the node of its last turn. The turn start and end special tokens
    get the first two ids after the vocabulary.

    Conversations are never truncated: one that exceeds ``sequence_tokens`` produces a longer
    sequence. Null roles and texts are treated as empty. Rows are ordered by turn, nulls last, with
    ties broken by role and text; duplicate rows count as separate turns. Rows with a null conv_id
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary_broadcast = turns_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA))

    def pack_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree = None
        for batch in batches:
            tree = tree or _PrefixTree(_build_tokenizer(*vocabulary_broadcast.value))
            for conv_id, path in zip(batch["conv_id"], batch["path"], strict=True):
                path = [(turn["role"], turn["text"]) for turn in path.as_py()]
                if not tree.add(
                    conv_id.as_py(), path, sequence_tokens, sequence_conversations
                ):
                    yield tree.sequence()
                    tree = _PrefixTree(tree.tokenizer)
                    tree.add(
                        conv_id.as_py(), path, sequence_tokens, sequence_conversations
                    )
        if tree:
            yield tree.sequence()

    return _order_depth_first(turns_df).mapInArrow(
        lambda batches: _to_record_batches(pack_sequences(batches), schema),
        SEQUENCE_SCHEMA,
    )


def decode_conversations(sequences_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last turn attends to.

    Returns one row per conversation: conv_id, the ``formatted`` text, its ``turns`` with role and
    text, and the ``learned`` text selected by the loss mask. The last two are unescaped.
    """
    vocabulary_broadcast = sequences_df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.pattern)
    )
    schema_ddl = "conv_id long, formatted string, masked array<string>"
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _build_tokenizer(*vocabulary_broadcast.value)
            for sequence in batch.to_struct_array():
                yield from _decode_paths(sequence, tokenizer)

    decoded_df = sequences_df.drop("position_ids").mapInArrow(
        lambda batches: _to_record_batches(decode_batches(batches), schema), schema_ddl
    )
    loss_text = array_join(transform("masked", unescape), "").alias("learned")
    turns = parse_turns(col("formatted")).alias("turns")
    return prevent_filter_pushdown(
        decoded_df.select("conv_id", "formatted", turns, loss_text), "turns", "learned"
    )


def _order_depth_first(turns_df: DataFrame) -> DataFrame:
    """Return each conversation's ``path`` of escaped turns, with shared prefixes adjacent."""
    conv_id = col("conv_id").cast("long")
    # Spark reuses one shuffle for both joins only if their input plans match. The join key
    # (route) is therefore non-nullable, so no null filter is added, and the id gets a new
    # alias, which the optimizer does not remove.
    keyed_df = turns_df.select(
        xxhash64(conv_id).alias("route"),
        conv_id.alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    shared_keys_df = _find_shared_prefix_routes(keyed_df)
    unique_prefix_df, shared_prefix_df = (
        _build_paths(keyed_df.join(shared_keys_df, "route", how))
        for how in ("anti", "semi")
    )
    sort_key = transform("path", lambda turn: xxhash64(turn))
    return unique_prefix_df.unionByName(shared_prefix_df.orderBy(sort_key, "conv_id"))


def _find_shared_prefix_routes(keyed_df: DataFrame) -> DataFrame:
    """Return the ``route`` key of each conversation that may share its first turn with another.

    Only hashes of the turns are shuffled, not their text.
    """
    turn_rank = rank().over(
        Window.partitionBy("conversation").orderBy(asc_nulls_last("turn"))
    )
    hashed_df = keyed_df.withColumn("opening", xxhash64("role", "text")).drop(
        "role", "text"
    )
    first_turns_df = hashed_df.withColumn("place", turn_rank).where("place = 1")
    first_hashes_df = stage(first_turns_df.select("route", "opening"))
    duplicate_hashes_df = (
        first_hashes_df.groupBy("opening").count().where("count > 1").select("opening")
    )
    return stage(
        lookup_join(first_hashes_df, duplicate_hashes_df, ["opening"], "semi").select(
            "route"
        )
    )


def _build_paths(keyed_df: DataFrame) -> DataFrame:
    path = transform(
        sort_array(collect_list(struct(col("turn").isNull(), "turn", "role", "text"))),
        lambda turn: struct(
            escape(turn.role, chat_template.ROLE_ESCAPES).alias("role"),
            escape(turn.text).alias("text"),
        ),
    )
    paths_df = keyed_df.groupBy("route", "conversation").agg(path.alias("path"))
    return paths_df.select(col("conversation").alias("conv_id"), "path")


def _build_tokenizer(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    next_id = max(ranks.values()) + 1
    special_tokens = {TURN_START: next_id, TURN_END: next_id + 1}
    return tiktoken.Encoding(
        "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, ARROW_BATCH_ROWS)
    )


class _PrefixTree:
    """Builder for one training sequence. Conversations must be added in depth-first order."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        self.tokenizer = tokenizer
        self._tokens = []
        self._positions = []
        self._mask = []
        self._nodes, self._conversations = [], []
        # (turn, node index) pairs for the most recently added conversation.
        self._branch: list[tuple[tuple[str, str], int]] = []

    def add(
        self,
        conv_id: int | None,
        path: list[tuple[str, str]],
        max_tokens: int,
        max_conversations: int,
    ) -> bool:
        """Add a conversation, or return False if it would exceed a limit.

        The first conversation is always accepted.
        """
        prefix_len, max_prefix_len = 0, min(len(path), len(self._branch))
        while (
            prefix_len < max_prefix_len
            and path[prefix_len] == self._branch[prefix_len][0]
        ):
            prefix_len += 1
        encoded_suffix = [self._encode(*turn) for turn in path[prefix_len:]]
        is_too_long = (
            encoded_suffix
            and len(self._tokens) + sum(len(ids) for ids, _ in encoded_suffix)
            > max_tokens
        )
        if self._conversations and (
            is_too_long or len(self._conversations) >= max_conversations
        ):
            return False
        del self._branch[prefix_len:]
        for turn, (ids, loss_mask) in zip(
            path[prefix_len:], encoded_suffix, strict=True
        ):
            self._grow(turn, ids, loss_mask)
        for _, node_index in self._branch:
            self._nodes[node_index]["weight"] += 1
        self._conversations.append({"conv_id": conv_id, "leaf": self._branch[-1][1]})
        return True

    def sequence(self) -> dict:
        return {
            "tokens": self._tokens,
            "position_ids": self._positions,
            "loss_mask": self._mask,
            "nodes": self._nodes,
            "conversations": self._conversations,
        }

    def _encode(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        encode_special = self.tokenizer.encode_single_token
        encode_text = self.tokenizer.encode_ordinary
        header_ids = [encode_special(TURN_START), *encode_text(role + "\n")]
        body_ids = encode_text(text)
        loss_mask = (
            [False] * len(header_ids) + [role == LOSS_ROLE] * len(body_ids) + [False]
        )
        return [*header_ids, *body_ids, encode_special(TURN_END)], loss_mask

    def _grow(
        self, turn: tuple[str, str], ids: list[int], loss_mask: list[bool]
    ) -> None:
        parent_index = self._branch[-1][1] if self._branch else None
        ancestors = (
            []
            if parent_index is None
            else _get_attention_intervals(self._nodes[parent_index])
        )
        start_position = sum(
            interval["stop"] - interval["start"] for interval in ancestors
        )
        span = {"start": len(self._tokens), "stop": len(self._tokens) + len(ids)}
        self._branch.append((turn, len(self._nodes)))
        self._nodes.append(
            span | {"parent": parent_index, "weight": 0, "ancestors": ancestors}
        )
        self._tokens += ids
        self._positions += range(start_position, start_position + len(ids))
        self._mask += loss_mask


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = list(node["ancestors"])
    start = node["start"]
    if intervals and intervals[-1]["stop"] == start:
        start = intervals.pop()["start"]
    return [*intervals, {"start": start, "stop": node["stop"]}]


def _decode_paths(
    sequence: pa.StructScalar, tokenizer: tiktoken.Encoding
) -> Iterator[dict]:
    tokens = sequence["tokens"].values.to_numpy()
    loss_mask = sequence["loss_mask"].values.to_numpy(zero_copy_only=False)
    for conversation in sequence["conversations"].as_py():
        intervals = _get_attention_intervals(
            sequence["nodes"][conversation["leaf"]].as_py()
        )
        token_indices = np.concatenate(
            [np.arange(span["start"], span["stop"]) for span in intervals]
        )
        ids = tokens[token_indices].tolist()
        # A path starts and ends with a special token, so the mask flips an even number of times.
        loss_spans = (np.flatnonzero(np.diff(loss_mask[token_indices])) + 1).reshape(
            -1, 2
        )
        yield {
            "conv_id": conversation["conv_id"],
            "formatted": tokenizer.decode(ids),
            "masked": [tokenizer.decode(ids[start:stop]) for start, stop in loss_spans],
        }
