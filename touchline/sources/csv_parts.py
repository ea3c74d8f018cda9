"""Executor-side writer for stacked CSV: streams encoded text to a part file in chunks.

Spark's built-in writers need each line as a single value and derive the header from the query plan.
This writer streams lines of any length, and each task reads the header from a shared folder.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext

_CHUNK_BYTES = 1 << 20


def _concat_to_buffer(texts: pa.Array) -> pa.Buffer:
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(list_array, b"")[0].as_buffer()


def _iter_name_fields(
    parts: list[bytes], first_number: int, width: int
) -> Iterator[bytes | pa.Buffer]:
    """Yield the comma-prefixed CSV header fields for one run of column names."""
    if any(special in part for part in parts for special in b',"\r\n'):
        parts = [part.replace(b'"', b'""') for part in parts]
        parts[0] = b'"' + parts[0]
        parts[-1] += b'"'
    parts[0] = b"," + parts[0]
    yield (field := str(first_number).encode().join(parts))
    chunk_size = _CHUNK_BYTES // len(field) + 1
    for start in range(first_number + 1, first_number + width, chunk_size):
        numbers = pa.array(
            np.arange(start, min(start + chunk_size, first_number + width))
        )
        separators = numbers.cast(pa.string()).cast(pa.binary())
        yield _concat_to_buffer(pc.binary_join_element_wise(*parts, separators))


def _iter_header_fields(dictionary: str, dataset: str) -> Iterator[bytes | pa.Buffer]:
    filesystem, folder = fs.FileSystem.from_uri(dictionary)
    entries = filesystem.get_file_info(fs.FileSelector(folder))
    part_files = [entry for entry in entries if entry.base_name.startswith("part-")]
    for entry in sorted(
        part_files, key=lambda info: (int(info.base_name.split("-")[1]), info.path)
    ):
        for batch in pq.ParquetFile(entry.path, filesystem=filesystem).iter_batches():
            runs = batch.filter(pc.equal(batch["dataset"], dataset))
            columns = (
                runs["parts"].cast(pa.list_(pa.binary())),
                runs["number"],
                runs["width"],
            )
            for run in zip(*(column.to_pylist() for column in columns)):
                yield from _iter_name_fields(*run)


def _expand_segments(pieces: pa.RecordBatch) -> Iterator[bytes | pa.Buffer]:
    texts = pieces["text"]
    repeat_counts = pieces["times"].to_numpy()
    offset = 0
    for index in np.flatnonzero(repeat_counts != 1).tolist():
        yield _concat_to_buffer(texts[offset:index])
        text = texts[index].as_buffer().to_pybytes()
        count = int(repeat_counts[index])
        offset = index + 1
        chunk_size = _CHUNK_BYTES // len(text) + 1
        for start in range(0, count, chunk_size):
            yield text * min(chunk_size, count - start)
    yield _concat_to_buffer(texts[offset:])


def write_part(
    batches: Iterable[pa.RecordBatch], folder: str, dictionary: str, dataset: str
) -> Iterator[pa.RecordBatch]:
    """Write the header, then each `text` repeated by its `times` value, and yield the record count.

    The file is named after its partition and renamed into place once complete, so retried or
    speculative tasks leave a single copy. Empty partitions write no file.
    """
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    task_context, (filesystem, root), n_records = (
        TaskContext.get(),
        fs.FileSystem.from_uri(folder),
        0,
    )
    file_name = f"part-{task_context.partitionId():06d}.csv"
    temp_path = f"{root}/_{file_name}.{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(temp_path, None, _CHUNK_BYTES) as file:
        for index, fields in enumerate(_iter_header_fields(dictionary, dataset)):
            file.write(fields if index else fields[1:])
        file.write(b"\n")
        for batch in chain([first_batch], batches):
            for text in _expand_segments(batch):
                file.write(text)
            n_records += batch["ends_record"].true_count
    filesystem.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"n_records": [n_records]})
