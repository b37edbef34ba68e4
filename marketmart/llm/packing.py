"""Pack tokenized documents into fixed-length training sequences.

A document is initially split only if it exceeds the sequence length. The pieces are hash-partitioned
into small pools, and each pool is packed into sequences of near-equal length by multiway
differencing. Pieces are split further only in pools that would otherwise need too much padding.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketmart.llm.arrays import iter_text_chunks
from marketmart.llm.corpus import map_batches, deduplicate_by_id, sanitize_utf8
from marketmart.llm.differencing import fit_windows
from marketmart.llm.encoding import TOKEN_ID, broadcast_tokenizer, create_encoder
from marketmart.operators.joins import prefilter_by_keys
from marketmart.runtime import materialize_as_parquet

SEQUENCE_LENGTH = 1024

_CHUNK_BYTES = 1 << 21
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids, sequence id and offset."""
    return pack_pieces(cut_pieces(documents, capacity, tokenizer_path), capacity)


def pack_with_checksums(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack like `pack_documents`, but return `ids_crc32` to avoid storing or shuffling token ids.

    Documents whose pieces are split during packing are tokenized a second time.
    """
    tokenize = partial(cut_pieces, capacity=capacity, tokenizer_path=tokenizer_path)
    texts = documents.select(col("doc_id").cast("long"), "text")
    checksummed = (
        tokenize(texts)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )
    packed = materialize_as_parquet(pack_pieces(checksummed, capacity))

    start = col("start")
    length = col("length")
    token_bytes = TOKEN_ID.itemsize
    piece_offset = start % capacity
    is_unsplit = (piece_offset == 0) & (
        length == least(col("doc_tokens") - start, lit(capacity))
    )
    parts = packed.filter(~is_unsplit).withColumn("first", start - piece_offset)
    if parts.isEmpty():
        return packed
    retokenized = tokenize(prefilter_by_keys(texts, parts, ["doc_id"])).select(
        "doc_id", start.alias("first"), "ids"
    )
    part_ids = substring(
        "ids",
        (token_bytes * piece_offset + 1).cast("int"),
        (token_bytes * length).cast("int"),
    )
    parts = parts.join(retokenized, ["doc_id", "first"]).withColumn(
        "ids_crc32", crc32(part_ids)
    )
    return packed.filter(is_unsplit).union(parts.select(packed.columns))


def cut_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
    *,
    end_id: int = 0,
    literal_specials: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of at most `capacity` tokens.

    A null or empty text produces one piece containing only `end_id`. Long texts are not truncated.
    Rows with a null id are dropped, the rest are deduplicated by id (see `deduplicate_by_id`), and
    other columns are ignored. Empty input returns no rows. For `literal_specials`, see `Encoder`.

    Returns:
        One row per piece: `doc_id`, `start` and `length` in tokens, `ids` as little-endian unsigned
        32-bit integers, and the document's total token count as `doc_tokens`.
    """
    texts = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    options = {
        "capacity": capacity,
        "end_id": end_id,
        "literal_specials": literal_specials,
    }
    tokenize = partial(_tokenize_and_split, tokenizer=tokenizer, **options)
    return map_batches(
        texts.select("doc_id", sanitize_utf8()), tokenize, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    pool_size: int = 2048,
    max_padding: float = 0.025,
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `start` and `length` columns.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    Ties are broken by `doc_id` and `start`, so the result does not depend on partitioning. Other
    columns are passed through, but existing `sequence_id` and `offset` columns are replaced.

    Args:
        pool_size: Average number of pieces packed together. Even a single document's pieces are
            distributed across pools, so this bounds task memory. Larger pools pad slightly less.
        max_padding: Approximate padding fraction at which pieces are split further. Each part has
            its own `start`, `length` and `ids`, and inherits the piece's other columns.
    """
    pieces = materialize_as_parquet(pieces.drop("sequence_id", "offset"))
    n_pools = pieces.count() // pool_size + 1
    bin_pack = partial(fit_windows, capacity=capacity, max_padding=max_padding)

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["piece"])
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        assignments = [
            (bin_index, offset, *part)
            for bin_index, parts in enumerate(bin_pack(rows["length"].to_pylist()))
            for part, offset in zip(
                parts, accumulate((part.length for part in parts), initial=0)
            )
        ]
        bin_index, offset, piece_index, piece_offset, length = np.array(
            assignments, np.int64
        ).T
        columns = {name: rows[name].take(piece_index) for name in rows.column_names}
        columns |= {
            "start": columns["start"].to_numpy() + piece_offset,
            "length": length,
        }
        if "ids" in columns:
            byte_ranges = TOKEN_ID.itemsize * np.column_stack(
                [piece_offset, piece_offset + length]
            )
            unsplit_ids = columns["ids"].to_pylist()
            columns["ids"] = [
                ids[start:end]
                for ids, (start, end) in zip(unsplit_ids, byte_ranges.tolist())
            ]
        rows = pa.table(columns, schema=rows.schema)
        sequence_id = bin_index * n_pools + pool["pool"][0].as_py()
        return rows.append_column("sequence_id", [sequence_id]).append_column(
            "offset", [offset]
        )

    pool_id = pmod(xxhash64("doc_id", "start"), lit(n_pools))
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    pooled = pieces.select(pool_id.alias("pool"), struct("*").alias("piece"))
    return pooled.groupBy("pool").applyInArrow(pack_pool, output_schema)


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, *, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, padded `ids`, unpadded `n_tokens` and `pieces`.

    `pieces` lists each piece's (offset, length, doc_id, start), for building attention masks.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, capacity * TOKEN_ID.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    literal_specials: bool,
) -> Iterator[list[tuple]]:
    encoder = create_encoder(tokenizer.value, literal_specials)
    end_token = np.array([end_id], TOKEN_ID)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        rows = []
        for doc_id, text in zip(*chunk.to_pydict().values()):
            ids = np.concatenate([encoder.ids(text), end_token])
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                rows.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
        yield rows
