"""Pack tokenised documents into training sequences of a fixed size.

Documents are encoded whole and end with a separator token. A document longer
than a sequence is cut into full pieces and a rest. Rests are placed by the
sum-of-squares rule: of all open sequences (and a new one) take the one after
which the squared numbers of open sequences per residual gap add up to the
least. That keeps gaps of all sizes available, so that few sequences stay
partly empty. Pieces are spread over groups of about ``GROUP_DOCUMENTS``
documents by hash; each group is packed in one task, longest piece first, and
leaves one or two sequences unfilled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attendflow.llm.text import bound_batches, lists, utf8_texts
from attendflow.llm.vocabulary import SharedTokenizer, forget_tokenizer, token_ids

CAPACITY = 4096
GROUP_DOCUMENTS = 8192


def token_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int = CAPACITY, end_id: int = 1
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and cut them into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). A NULL text counts as empty and gives one piece with the end
    token alone. Repeated rows give repeated pieces; other columns are left out.
    """
    bound_batches(docs.sparkSession)
    width, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        counts, numbers, pieces = [], [], []
        for ids in token_ids(tokenizer).of(utf8_texts(texts)):
            ids += end
            found = [ids[i : i + width] for i in range(0, len(ids), width)]
            counts.append(len(found))
            numbers.extend(range(len(found)))
            pieces.extend(found)
        number = np.array(numbers, np.int64)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        fields = {
            "piece": pa.array(number, pa.int32()),
            "start": pa.array(number * capacity),
            "length": pa.array(length),
            "ids": pa.array(pieces, pa.binary()),
        }
        return lists(counts, pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    return docs.select("doc_id", F.explode(cut("text")).alias("piece")).select("doc_id", "piece.*")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    # Moving a sequence from gap g to g - size changes the sum of squares by
    # leave[g] + reach[g - size]; a full sequence leaves the sum.
    empty = 1 << 40
    counts = [0] * (capacity + 1)  # open sequences per residual gap
    leave, reach = np.full(capacity + 1, empty), np.ones(capacity + 1, np.int64)
    reach[0] = 0
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def count(gap: int, change: int) -> None:
        counts[gap] += change
        leave[gap] = 1 - 2 * counts[gap] if counts[gap] else empty
        reach[gap] = 1 + 2 * counts[gap]

    for i, size in enumerate(lengths.tolist()):
        change = leave[size:] + reach[: capacity + 1 - size]
        best = int(change.argmin())
        if change[best] > reach[capacity - size]:
            places[i], gap, used = used, capacity, used + 1
        else:
            gap = size + best
            places[i] = waiting[gap].pop()
            count(gap, -1)
        offsets[i] = capacity - gap
        if gap > size:
            waiting[gap - size].append(int(places[i]))
            count(gap - size, 1)
    return places, offsets


def place_pieces(pieces: DataFrame, documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns,
    which are kept (except earlier columns with the two new names).
    ``documents`` is about the number of pieces shorter than ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(documents / GROUP_DOCUMENTS))
    schema = T.StructType([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    mixed = F.xxhash64(*pieces.columns)
    keyed = pieces.select(
        F.struct(*pieces.columns).alias("row"), F.pmod(mixed, F.lit(groups)).alias("group"), mixed.alias("tie")
    )

    def pack(table: pa.Table) -> pa.Table:
        forget_tokenizer()  # a group needs its room
        rows = pa.Table.from_batches(
            [pa.RecordBatch.from_struct_array(chunk) for chunk in table["row"].chunks]
        )
        length = rows["length"].to_numpy()
        order = np.lexsort((table["tie"].to_numpy(), -length))
        places, offsets = np.zeros_like(length), np.zeros_like(length)
        places[order], offsets[order] = sum_of_squares(length[order], capacity)
        first = table["group"][0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(places + first)).append_column("offset", pa.array(offsets))

    return keyed.groupBy("group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: SharedTokenizer, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` into sequences: the columns of ``token_pieces`` with their places.

    An empty table gives an empty result.
    """
    return place_pieces(token_pieces(docs, tokenizer, capacity), docs.count(), capacity)
