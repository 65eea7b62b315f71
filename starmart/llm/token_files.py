"""Writing the token ids of a corpus as ordered binary files, and reading them back.

Documents are spread over tasks by ranges of their key, so file after file
holds them in ascending order. Each task packs its ids (see ``packed_ids``) and
puts a finished file in place with one rename, so a lost task leaves nothing a
reader would see and its rerun writes the same file. An index table gives each
file's first position in the corpus.
"""

from __future__ import annotations

import uuid
from array import array

import numpy as np
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.arrow_rows import batches, slices
from starmart.llm.encoders import json_tokenizer, words_released
from starmart.llm.packed_ids import PackedIds, pack

# A file is closed beyond this many ids, about 8 MB; a file is read as one row.
FILE_IDS = 1 << 22
# Ids unpacked at once when reading.
READ_IDS = 1 << 20

INDEX = T.StructType([T.StructField("file", T.StringType()), T.StructField("n_ids", T.LongType())])
READ = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
                     T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])


def _put(folder: str, name: str, data: bytes) -> None:
    """Write a file under another name first, then rename it into place."""
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, f"{root}/{name}")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int | None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text to files below ``folder``, in ascending order of ``key``.

    ``end_id`` closes each document if given. A null text counts as empty. Null keys come first
    and stay null; rows with the same key are all kept, ordered by their text. An empty
    table writes an index without files. ``folder`` must be new and visible to all executors.
    """

    def write(source):
        part, n_files = TaskContext.get().partitionId(), 0
        ids, lengths, keys, nulls = [], [], [], []

        def close():
            nonlocal n_files, ids, lengths, keys, nulls
            row = np.frombuffer(b"".join(ids), "<u4")
            name = f"{part:07d}-{n_files:05d}.ids"
            _put(f"{folder}/ids", name, pack(row, np.array(lengths), np.array(keys), np.array(nulls)))
            n_files, ids, lengths, keys, nulls = n_files + 1, [], [], [], []
            return name, len(row)

        end = array("I", [] if end_id is None else [end_id]).tobytes()
        held = 0
        for b in slices(source):
            for k, row in zip(b.column(0).to_pylist(), json_tokenizer(tokenizer).encode(b.column(1).to_pylist())):
                ids.append(row + end)
                lengths.append(len(ids[-1]) // 4)
                keys.append(k or 0)
                nulls.append(k is None)
                held += lengths[-1]
                if held >= FILE_IDS:
                    yield close()
                    held = 0
        if lengths:
            yield close()

    ordered = (docs.select(F.col(key).cast("long"), text).repartitionByRange(F.col(key).asc_nulls_first())
               .sortWithinPartitions(F.col(key).asc_nulls_first(), text))
    written = ordered.mapInArrow(words_released(lambda source: batches(write(source), INDEX)), INDEX)
    written.write.parquet(f"{folder}/written")
    # One row for each file, so the running sum is small whatever the corpus holds.
    before = F.sum("n_ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    (docs.sparkSession.read.schema(INDEX).parquet(f"{folder}/written")
     .withColumn("first", F.coalesce(before, F.lit(0))).write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of the files: key, ids before it in the corpus, number of ids, and the ids
    as little-endian unsigned 32-bit integers."""

    def unpack(source):
        for b in source:
            for data, first in zip(b.column(0), b.column(1).to_pylist()):
                packed = PackedIds(data.as_py())
                ends = np.cumsum(packed.lengths)
                doc = 0
                while doc < len(ends):
                    start = int(ends[doc] - packed.lengths[doc])
                    last = max(doc + 1, int(np.searchsorted(ends, start + READ_IDS, "right")))
                    ids = packed.ids(start, int(ends[last - 1])).astype("<u4").tobytes()
                    for d in range(doc, last):
                        at, n = int(ends[d] - packed.lengths[d]), int(packed.lengths[d])
                        yield (None if packed.nulls[d] else int(packed.keys[d]), first + at, n,
                               ids[4 * (at - start):4 * (at - start + n)])
                    doc = last

    index = spark.read.parquet(f"{folder}/index").select("file", "first")
    files = (spark.read.format("binaryFile").load(f"{folder}/ids").withColumn("file", F.substring_index("path", "/", -1))
             if index.limit(1).count() else spark.createDataFrame([], "content binary, file string"))
    return (files.join(index, "file").select("content", "first")
            .mapInArrow(lambda source: batches(unpack(source), READ, 2_000), READ))
