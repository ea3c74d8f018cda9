"""A positional inverted index over a corpus, for exact phrase and proximity search.

As in a search engine, the index is partitioned by document: every few megabytes of text form a
segment with its own posting lists, stored as one Parquet row. Neither building nor searching
shuffles the corpus, and posting lists do not grow with it, even for the most frequent terms.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, length, lit, pmod, xxhash64

from touchline.errors import InputError
from touchline.llm.arrays import split_text_batches
from touchline.llm.corpus import prepare_keyed_texts
from touchline.llm.postings import QueryBlock, Segment, build_segment, build_query_block
from touchline.scratch import new_scratch_path
from touchline.sources.folders import to_arrow_uri, list_subfolders

_SEGMENT_SCHEMA = """doc_id array<bigint>, text_hash array<bigint>, n_words array<bigint>,
    terms array<binary>, counts array<int>, gaps binary"""
# Rows are megabytes in size, so Parquet must check its buffer sizes after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
# A serialized query block is many times larger than its text, so it passes through Spark in chunks.
_CHUNK_BYTES = 2**20


class PositionalIndex:
    """An index persisted at `path`, which any later session can open and search.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 4 * 2**20
    ) -> "PositionalIndex":
        """Index every word of `docs` (`doc_id`, `text`) into the new directory `path`.

        A text larger than `segment_bytes` is stored in its own segment.
        """
        segments = prepare_keyed_texts(docs).mapInArrow(
            lambda batches: map(
                build_segment, split_text_batches(batches, segment_bytes)
            ),
            _SEGMENT_SCHEMA,
        )
        segments.write.options(**_WRITE_OPTIONS).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `n_words` for every indexed row."""
        return self.segments.select(
            inline(arrays_zip("doc_id", "text_hash", "n_words"))
        )

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 * 2**20,
    ) -> DataFrame:
        """Search for each item's `text`, or for each of its `window`-word n-grams if specified.

        An item shorter than the window is a single phrase, and one with no words matches nothing.
        `slop` allows up to that many intervening words in a phrase, whose words must still appear
        in order; a match is then a minimal span, containing no shorter match.

        Returns `doc_id`, `text_hash`, `item_id` and the word offsets `start` (0-based) and `end`
        (exclusive); overlapping matches of the same item are merged. Tasks build query blocks from
        about `block_bytes` of text, never splitting an item, and write them to the shared scratch
        directory. The index is scanned once, and its tasks load the blocks one at a time through
        Arrow's file systems, so each task holds at most two in memory.
        """
        if slop < 0 or (window is not None and window < 1):
            raise InputError(
                "a window needs at least one word, and the slop cannot be negative"
            )
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"doc_id bigint, text_hash bigint, item_id {id_type}, start bigint, end bigint"
        spark = items.sparkSession
        path = new_scratch_path(spark, "query-blocks")
        _store_blocks(items, window, block_bytes, path)
        search = partial(
            _search_segments,
            to_arrow_uri(spark, path),
            list_subfolders(spark, path),
            slop,
        )
        return self.segments.mapInArrow(search, schema)


def _store_blocks(
    items: DataFrame, window: int | None, block_bytes: int, path: str
) -> None:
    """Hash-partition the distinct items into query blocks and write each to its own directory."""

    def serialize_block(group: pa.Table) -> pa.Table:
        ids = group["item_id"].combine_chunks()
        texts = group["text"].to_pylist()
        serialized = build_query_block(ids, texts, window).to_bytes()
        starts = range(0, len(serialized), _CHUNK_BYTES)
        chunks = [serialized[start : start + _CHUNK_BYTES] for start in starts]
        block_ids = pa.repeat(group["block"][0], len(chunks))
        return pa.table({"block": block_ids, "start": list(starts), "piece": chunks})

    texts = (
        items.where("text IS NOT NULL")
        .selectExpr("item_id", "binary(text) AS text")
        .distinct()
    )
    n_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 0
    block_id = pmod(
        xxhash64("item_id", "text"), lit(n_bytes // max(block_bytes, 1) + 1)
    )
    groups = texts.withColumn("block", block_id).groupBy("block")
    blocks = groups.applyInArrow(
        serialize_block, "block bigint, start bigint, piece binary"
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(path, partitionBy="block")


def _search_segments(
    uri: str, blocks: Sequence[str], slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)

    def read_parquet(path: str) -> pa.Table:
        with filesystem.open_input_file(path) as file:
            return pq.ParquetFile(file).read(use_threads=False)

    @lru_cache(maxsize=1)
    def load_block(block: str) -> QueryBlock:
        files = filesystem.get_file_info(FileSelector(f"{folder}/{block}"))
        chunks = pa.concat_tables(
            read_parquet(file.path) for file in files if file.extension == "parquet"
        )
        return QueryBlock.from_bytes(
            b"".join(chunks.sort_by("start")["piece"].to_pylist())
        )

    for batch in batches:
        for row in range(batch.num_rows):
            segment = Segment(batch.slice(row, 1))
            for block in blocks:
                yield segment.search(load_block(block), slop)
