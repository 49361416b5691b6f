"""Text helpers the operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_SPACE = re.compile(rb"[ \t-\r]")

#: Texts are split into words this many bytes at a time, so that a very long
#: text never becomes one very long list.
BLOCK_BYTES = 1 << 20


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def folded(text: str | None) -> bytes:
    """UTF-8 bytes of ``text`` with A-Z lower-cased and nothing else; null is empty."""
    return text.encode().lower() if text else b""


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` between ASCII white space, a block at a time."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end
