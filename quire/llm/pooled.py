"""Counts over the whole corpus for texts that are coded in blocks.

A block has the distinct words of many texts as hashes, and the texts as numbers of
these words.  Blocks stay where they are.  To learn what the corpus knows of its words
or phrases, a block asks for its distinct keys: they are dealt by hash to slices, added
up there, and the answers go back to each block.  A key counts once for a block, however
often it occurs, so no word makes a slice large.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.sources.tables import work_dir

SLICE = 1_000_000  # words for each slice of keys
ASKED = "block long, slice long, width int, keys binary, values binary"
_MIX, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(32)


def phrase_keys(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """One 64-bit key for each row of word hashes."""
    mixed = np.full(len(hashes), seed, np.uint64)
    for column in hashes.T:
        mixed = (mixed ^ mixed >> _SHIFT) * _MIX + column
    return mixed ^ mixed >> _SHIFT


class Numbers(dict):
    """Numbers words in the order in which they come; ``end`` is 0."""

    def __init__(self, end: bytes):
        super().__init__({end: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _order(keys: np.ndarray, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each key, and the order by slice and key in which a block asks."""
    home = (keys % np.uint64(slices)).astype(np.int64)
    return home, np.lexsort((keys, home))


def pack(values: np.ndarray) -> bytes:
    """Compressed values; all first bytes stand in front, then all second ones, since these are alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().reshape(-1).view(kind)


def pack_numbers(values: np.ndarray) -> bytes:
    """Columns of numbers that are multiples of an eighth, as integers no wider than they need."""
    eighths = np.rint(8 * values.T.reshape(-1)).astype(np.int64)
    size = next(size for size in (2, 4, 8) if size == 8 or np.abs(eighths).max(initial=0) < 2 ** (8 * size - 1))
    return bytes([size]) + pack(eighths.astype(f"i{size}"))


def unpack_numbers(data: bytes, width: int) -> np.ndarray:
    """The columns again, a row for each key."""
    return unpack(data[1:], np.dtype(f"i{data[0]}")).reshape(width, -1).T / 8


def kept_in_place(blocks: DataFrame, parts: int) -> DataFrame:
    """The blocks as a table bucketed by block, so that joins move only the other side.

    ``parts`` is the number of partitions of the texts.
    """
    spark = blocks.sparkSession
    # With fewer buckets than shuffle partitions, a join would move the blocks after all.
    buckets = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
    name = f"coded_texts_{uuid4().hex}"
    blocks.write.bucketBy(buckets, "block").option("path", work_dir(spark, name)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files stay
    return table


def pooled(
    asked: DataFrame,
    slices: int,
    finish: Callable[[np.ndarray, np.random.Generator], np.ndarray],
) -> tuple[DataFrame, np.ndarray]:
    """What all blocks together say of each block's keys.

    ``asked`` has rows of `dealt`: distinct 64-bit keys and some numbers for each, all of them
    multiples of an eighth.  The numbers of a key are added up and given to ``finish``, a row a key.
    Returns ``block, answers``, with the finished rows in the order asked, behind each a 1 in
    the first block that asks for the key and else a 0; and the sums of all finished rows,
    each key counted once.
    """

    def pool(table: pa.Table) -> pa.Table:
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        blocks, number = table["block"].to_numpy()[order], int(table["slice"][0].as_py())
        keys = [unpack(table["keys"][int(row)].as_py(), np.uint64) for row in order]
        values = [unpack_numbers(table["values"][int(row)].as_py(), table["width"][0].as_py()) for row in order]
        _, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        values = np.concatenate(values)
        sums = np.stack([np.bincount(which, column, len(first)) for column in values.T], 1)
        found = finish(sums, np.random.default_rng(number))
        owner = np.zeros(len(which))
        owner[first] = 1
        rows = np.c_[found[which], owner]
        cuts = np.cumsum([len(own) for own in keys])[:-1]
        return pa.table(
            {
                "block": pa.array([*blocks.tolist(), None], pa.int64()),
                "slice": pa.array([number] * (len(blocks) + 1), pa.int64()),
                "found": pa.array([*(pack_numbers(part) for part in np.split(rows, cuts)), None], pa.binary()),
                "totals": pa.array([[]] * len(blocks) + [[*found.sum(0), float(len(found))]], pa.list_(pa.float64())),
            }
        )

    answers = asked.groupBy("slice").applyInArrow(pool, "block long, slice long, found binary, totals array<double>").checkpoint()
    sums = answers.where("block IS NULL").select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(F.sum("total"))
    totals = np.array([total for _, total in sorted(sums.collect())])  # one for each column
    by_block = answers.where("block IS NOT NULL").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slice", "found"))).alias("answers"))
    return by_block, totals


def dealt(block: int, keys: np.ndarray, values: np.ndarray, slices: int) -> pa.RecordBatch:
    """A block's question, cut by slice."""
    home, order = _order(keys, slices)
    names, starts = np.unique(home[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(names) else []
    return pa.record_batch(
        {
            "block": pa.array([block] * len(names), pa.int64()),
            "slice": pa.array(names),
            "width": pa.array([values.shape[1]] * len(names), pa.int32()),
            "keys": pa.array([pack(keys[part]) for part in parts], pa.binary()),
            "values": pa.array([pack_numbers(values[part]) for part in parts], pa.binary()),
        }
    )


def answered(answers: list[dict], keys: np.ndarray, slices: int, width: int) -> np.ndarray:
    """The answers to a block's question, a row for each key."""
    rows = np.zeros((len(keys), width))
    if len(keys):
        rows[_order(keys, slices)[1]] = np.concatenate([unpack_numbers(part["found"], width) for part in answers])
    return rows
