"""Words as the search and overlap operators see them, and query sets in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

# A-Z become lower case, every other ASCII character but digits and a-z a space.
# All bytes of characters beyond ASCII stay, so they are word characters.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

# Most text of a query set that is held, and sent to the executors, at once.
BLOCK_BYTES = 2**23


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters (A-Z lower-cased) and characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def query_blocks(queries: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """The rows of a query set with two columns, (id, text), in blocks of about ``block_bytes`` of text.

    A block is read only when the one before it has been used.
    """
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
