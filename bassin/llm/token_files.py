"""A tokenized corpus stored as seekable zstd shards sorted by doc_id, written and read on the executors.

    <location>/shards/      shard files, whose names sort in doc_id order
    <location>/manifest/    a table with one row per shard: its name, doc_ids, n_tokens and start

Each task attempt writes unique file names, and only shards listed in the manifest belong to the
corpus. A failed or retried task can therefore leave orphan files, but cannot corrupt the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from bassin.llm.batches import as_objects, slice_texts, text_or_empty
from bassin.llm.seekable import ShardReader, ShardWriter
from bassin.llm.steps import checkpoint_to_storage
from bassin.llm.tokenizing import MEMO_CHUNK_BYTES, TextEncoder, count_token_ids
from bassin.operators.ordering import with_running_total
from bassin.storage.filesystem import qualify_location
from bassin.storage.folder import Folder
from bassin.storage.table import Table

_SHARD_SCHEMA = "shard string, doc_ids array<bigint>, n_tokens bigint"
_DOCUMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class ShardFormat:
    """Shard settings: bytes per token id (2 or 4), zstd level, and the size at which a shard rolls over."""

    id_bytes: int = 4
    level: int = 3
    shard_bytes: int = 64 << 20

    def __post_init__(self):
        if self.id_bytes not in (2, 4):
            raise ValueError("an id takes 2 or 4 bytes")


class TokenizedCorpus:
    """A tokenized corpus stored at `location`, a directory accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_location(spark, location)
        self._manifest = Table(spark, f"{self.location}/manifest")

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int | None = None,
        layout: ShardFormat = ShardFormat(),
    ) -> None:
        """Tokenize each `text` in full and store it by `doc_id`, atomically replacing any existing corpus.

        Null text is treated as empty. Null doc_ids sort first, and rows with duplicate doc_ids get
        separate, adjacent frames. Other columns are ignored. Empty input produces a corpus with no shards.
        """
        # Shuffle before tokenizing: text is smaller than token ids, and range partitioning reads its input twice.
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
        )
        sort_keys = ["doc_id", xxhash64("text"), "origin"]
        partitioned_df = texts.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(*sort_keys)
        write_partition = partial(
            _write_shards,
            self.location,
            layout,
            TextEncoder(self.spark, tokenizer_path, end_id),
        )
        shards = checkpoint_to_storage(
            partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _SHARD_SCHEMA
            )
        )
        end_offsets_df = with_running_total(shards, "end", "n_tokens", ["shard"])
        manifest = end_offsets_df.withColumn(
            "start", col("end") - col("n_tokens")
        ).drop("end")
        self._manifest.replace(manifest)

    def manifest(self) -> DataFrame:
        return self._manifest.read()

    def read(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids` for each document.

        If `doc_ids_df` is given, only frames with a matching `doc_id` are read and decompressed. Null,
        unknown and duplicate ids in it add no rows. A checksum mismatch fails the job.
        """
        manifest = self.manifest()
        if doc_ids_df is None:
            requests = manifest.select(
                "shard", "start", sequence(lit(0), size("doc_ids") - 1).alias("frames")
            )
        else:
            frames = manifest.select(
                "shard", "start", posexplode("doc_ids").alias("frame", "doc_id")
            )
            matched_frames = frames.join(
                doc_ids_df.select("doc_id").distinct(), "doc_id", "semi"
            )
            requests = matched_frames.groupBy("shard", "start").agg(
                sort_array(collect_list("frame")).alias("frames")
            )
        # Request rows are tiny relative to the work they trigger, so Spark must not coalesce partitions by size.
        partitioned_df = requests.repartition(
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        documents = partitioned_df.mapInArrow(
            partial(_read_frames, self.location),
            "doc_id bigint, start bigint, ids binary",
        )
        return documents.select(
            "doc_id", "start", count_token_ids("ids").alias("n_tokens"), "ids"
        )


def _write_shards(
    location: str,
    layout: ShardFormat,
    encode: TextEncoder,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid4().hex[:12]
    for shard_index, shard in enumerate(_build_shards(layout, encode, batches)):
        name = f"part-{partition_id:08d}-{shard_index:06d}-{attempt_id}.zst"
        folder.write(f"shards/{name}", shard.finish())
        doc_ids = pa.array([shard.doc_ids], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"shard": [name], "doc_ids": doc_ids, "n_tokens": [shard.n_tokens]}
        )


def _build_shards(
    layout: ShardFormat, encode: TextEncoder, batches: Iterator
) -> Iterator[ShardWriter]:
    shard = ShardWriter(layout.id_bytes, layout.level)
    for docs in (
        batch[chunk]
        for batch in batches
        for chunk in slice_texts(batch["text"], MEMO_CHUNK_BYTES)
    ):
        for doc_id, ids in zip(
            docs["doc_id"].to_pylist(), as_objects(encode(docs["text"]))
        ):
            shard.add(doc_id, ids)
            if len(shard.content) >= layout.shard_bytes:
                yield shard
                shard = ShardWriter(layout.id_bytes, layout.level)
    if shard.doc_ids:
        yield shard


def _read_frames(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    for batch in batches:
        for name, start, frames in zip(
            batch["shard"].to_pylist(), batch["start"].to_pylist(), batch["frames"]
        ):
            with folder.open(f"shards/{name}") as file:
                shard = ShardReader(file)
                for frame_batch in batched(frames.as_py(), _DOCUMENTS_PER_BATCH):
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(
                                [shard.doc_ids[frame] for frame in frame_batch],
                                pa.int64(),
                            ),
                            "start": [
                                start + shard.starts[frame] for frame in frame_batch
                            ],
                            "ids": [shard.ids(frame) for frame in frame_batch],
                        }
                    )
