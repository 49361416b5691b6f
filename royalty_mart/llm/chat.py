"""Conversations as training texts with a loss mask.

The template marks each turn as ``<|im_start|>role``, a new line, the text and
``<|im_end|>``. A control string inside a text or role is escaped with a
backslash after its ``<``, so that it can't end or open a turn, and the
original can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"

_ESCAPED = re.compile(r"<\\(\\*)\|")


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and where each begins and the last ends."""
    texts = pa.concat_arrays([texts])  # a sliced array starts amid its buffers
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets - offsets[0]).astype(np.int64)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All turns in one buffer, and where each turn begins and the last ends."""
    parts = [START, _bytes(roles), BREAK, _bytes(texts), END]
    sizes = np.stack([np.full(len(roles), len(p)) if isinstance(p, bytes) else np.diff(p[1]) for p in parts], axis=1)
    ends = np.cumsum(sizes).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(ends[-1, -1] if len(ends) else 0, np.uint8)
    for part, begin, size in zip(parts, begins.T, sizes.T):
        if isinstance(part, bytes):
            out[begin[:, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
        else:
            data, offsets = part
            out[np.repeat(begin - offsets[:-1], size) + np.arange(len(data))] = data
    return out, np.append(begins[:, 0], len(out))


def _format(trained_role: str):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = object(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, role = batch["conv_id"], pc.fill_null(batch["role"], "")
            roles = pc.replace_substring(pc.replace_substring(role, "\\", "\\\\"), "\n", "\\n")
            roles, texts = _escape(roles), _escape(pc.fill_null(batch["text"], ""))
            data, begins = assemble(roles, texts)
            key = pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)
            null = pc.is_null(ids).to_numpy(zero_copy_only=False)
            new = np.append(True, (key[1:] != key[:-1]) | (null[1:] != null[:-1]))
            first = np.flatnonzero(new)
            text_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            before = pc.utf8_length(roles).to_numpy(zero_copy_only=False) + len(START) + len(BREAK)
            turn_chars = np.cumsum(before + text_chars + len(END))
            conversation = np.cumsum(new) - 1
            start = turn_chars - text_chars - len(END)
            start -= np.append(0, turn_chars)[first][conversation]
            trained = np.flatnonzero(pc.equal(role, trained_role).to_numpy(zero_copy_only=False))
            spans = pa.StructArray.from_arrays(
                [pa.array(start[trained]), pa.array((start + text_chars)[trained])], ["start", "end"])
            bounds = np.searchsorted(trained, np.append(first, len(key))).astype(np.int32)
            parts = np.zeros(len(first), np.int32)
            part = parts[0] = part + 1 if ids[0].as_py() == last else 0
            if len(first) > 1:
                part = 0
            last = ids[-1].as_py()
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(first)), pa.array(parts),
                pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(
                    np.append(begins[first], len(data)).astype(np.int32)), pa.py_buffer(data)]),
                pa.ListArray.from_arrays(pa.array(bounds), spans),
            ], ["conv_id", "part", "text", "loss"])
    return form


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, part, text, loss) from ``turns`` (conv_id, turn, role, text).

    ``loss`` lists the spans of ``text``, in characters, that a model is to
    learn: the texts of ``trained_role``. Turns are ordered by ``turn``, ties by
    role and text. Null texts and roles are empty; turns without conv_id form
    one conversation. A conversation too long for one batch of rows goes on
    in further parts, each of whole turns.
    """
    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(
        _format(trained_role), "conv_id long, part int, text string, loss array<struct<start: long, end: long>>")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in text.split(END.decode())[:-1]:
        role, content = turn.removeprefix(START.decode()).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        yield role, unescape(content)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    state = None
    def row():
        conv_id, turns, all_turns, chars, loss, size = state
        return conv_id, turns, all_turns.hexdigest(), chars, loss.hexdigest(), size
    for batch in batches:
        done = []
        for conv_id, part, text, loss in batch.itertuples(index=False):
            if part == 0:
                if state:
                    done.append(row())
                state = [None if pd.isna(conv_id) else int(conv_id), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, content in read_turns(text):
                state[1] += 1
                state[2].update(f"{role}\n{content}\n".encode())
            for span in loss:
                learned = unescape(text[span["start"]:span["end"]])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(text)
        yield pd.DataFrame(done, columns=DIGESTS)
    if state:
        yield pd.DataFrame([row()], columns=DIGESTS)


DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation of ``format_conversations`` says when read back.

    Takes that function's rows as they come, since parts follow each other there.
    """
    return formatted.mapInPandas(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Turns, learned text and size of every conversation, read back from its formatted text."""
    return conversation_digests(format_conversations(turns))
