"""Format conversations as token ids with a loss mask, and read them back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerfline.llm.encoding import encoder

TURN, SAYS, END = "<turn>", "<says>", "</turn>"
CONTROL = (TURN, SAYS, END)
TRAINED_ROLE = "assistant"

_CONTROL = re.compile(r"\\|<(?=/?turn>|says>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(text: str) -> str:
    """The text with no control string left in it: ``<turn>`` becomes ``<\\turn>``, a backslash two."""
    return _CONTROL.sub(lambda m: "\\\\" if m[0] == "\\" else "<\\", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversations(turns: DataFrame, vocabulary: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """A row per turn: conv_id, turn, tokens, loss_mask, position and first_token.

    A turn reads ``<turn>role<says>text</turn>``.  The role and the text are encoded on
    their own, after escaping, and the three control strings are single ids spliced in
    between: the first ids that the vocabulary leaves free.  ``tokens`` packs ids as
    little-endian unsigned 32-bit integers; ``loss_mask`` has a byte per token, 1 on the
    text of ``trained_role`` turns.  ``position`` numbers the turns of a conversation from
    0, and ``first_token`` is where the turn's tokens start in it.

    Turns go by ``turn``, nulls first; ties by role, then text.  Repeated rows are turns of
    their own.  Null roles and texts are empty; a null conv_id is a conversation.  A
    conversation may be longer than memory: no row or task state holds it whole.  Only
    conv_id, turn, role and text are read.
    """

    def encode_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        turn_id, says_id, end_id = ((words.size + i).to_bytes(4, "little") for i in range(3))
        for batch in batches:
            tokens, masks = [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3)):
                who, said = words.encode(escaped(role or "")), words.encode(escaped(text.as_py() or ""))
                packed = b"".join((turn_id, who, says_id, said, end_id))
                edges = np.zeros(len(packed) // 4, dtype=np.int8)
                if role == trained_role and said:
                    edges[2 + len(who) // 4] = 1
                    edges[-1] = -1
                tokens.append(packed)
                masks.append(np.cumsum(edges, dtype=np.int8).tobytes())
            columns = [*batch.columns, pa.array(tokens, pa.binary()), pa.array(masks, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "tokens", "loss_mask"])

    plain = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    encoded = plain.mapInArrow(encode_turns, "conv_id long, turn long, role string, text string, tokens binary, loss_mask binary")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    length = (F.length("tokens") / 4).cast("long")
    return encoded.select(
        "conv_id",
        "turn",
        "tokens",
        "loss_mask",
        (F.row_number().over(order) - 1).alias("position"),
        (F.sum(length).over(before) - length).alias("first_token"),
    )


class Conversation:
    """What has been read of one conversation; keeps running digests, no text."""

    def __init__(self, conv_id: int | None, hasher):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hasher(), hasher()

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def conversation_digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Per conversation, digests of what its token ids and loss mask say when decoded.

    ``turns_sha256`` covers role, newline, text and newline of every turn, and
    ``loss_sha256`` the text under the loss mask, both unescaped.  ``formatted_chars``
    counts the formatted text with its control strings.  Turns stream by in order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        words = encoder(vocabulary)
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
            + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        now: Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, packed, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "tokens", "loss_mask"))):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = Conversation(conv_id, sha256)
                ids = np.frombuffer(packed, dtype="<u4")
                says = int((ids == words.size + 1).argmax())
                role, text = words.decode(ids[1:says].tobytes()), words.decode(ids[says + 1 : -1].tobytes())
                trained = unescaped(words.decode(ids[np.frombuffer(mask, dtype=np.int8) == 1].tobytes()))
                now.n_turns += 1
                now.turns.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                now.loss.update(trained.encode())
                now.loss_chars += len(trained)
                now.formatted_chars += len(role) + len(text) + sum(map(len, CONTROL))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(now.row(), schema)], schema=schema)

    in_order = formatted.select("conv_id", "position", "tokens", "loss_mask").repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of all conversations after formatting them and reading them back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return conversation_digests(format_conversations(turns, vocabulary), vocabulary)
