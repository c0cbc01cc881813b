"""Byte-level BPE over overlapping chunks, so that a long text is tokenized in parallel across tasks.

A chunk may start inside a pre-token, which makes its first boundaries wrong. From the first boundary it shares with
the previous chunk, both split the text identically. That boundary is the *seam*, where their outputs are joined.
"""

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    every,
    explode,
    first,
    get,
    isnull,
    lag,
    lead,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from gaugewell.llm.batches import (
    Columns,
    apply_to_slices,
    map_batches,
    iter_slices,
    sanitize_text,
)
from gaugewell.llm.vocabulary import Vocabulary

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Return one row per chunk, shuffled across the cluster. Rows with the same id and text share their chunks."""
    strides = texts.select(
        "doc_id",
        sha2(
            concat(coalesce(col("doc_id").cast("string"), lit("")), lit(":"), "text"),
            256,
        ).alias("key"),
        regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0).alias(
            "strides"
        ),
    )
    chunks = transform(
        "strides",
        lambda x, i: concat_ws("", x, get("strides", i + 1).substr(1, overlap)),
    )
    return (
        strides.select("doc_id", "key", posexplode(chunks).alias("number", "text"))
        .groupBy("key", "number")
        .agg(
            first("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("text").alias("text"),
        )
    )


def _find_chunk_boundaries(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return the ``start`` and ``end`` character offsets each chunk encodes. ``end`` is null after the last seam."""

    def find_overlap_boundaries(text: str) -> dict[str, list[int]]:
        # The start of the last pre-token may be an artifact of truncating the chunk.
        boundaries = list(accumulate(map(len, vocabulary.pre_tokens(text)), initial=0))[
            :-2
        ]
        head = [boundary for boundary in boundaries[:overlap] if boundary < overlap]
        tail = [
            boundary - chunk_chars
            for boundary in boundaries[-overlap:]
            if boundary >= chunk_chars
        ]
        return {"head": head, "tail": tail}

    def scan_chunks(texts: pa.Array) -> pa.Array:
        results = [find_overlap_boundaries(text) for text in texts.to_pylist()]
        return pa.array(
            results,
            pa.struct({"head": pa.list_(pa.int32()), "tail": pa.list_(pa.int32())}),
        )

    chunk_window = Window.partitionBy("key").orderBy("number")
    boundaries = apply_to_slices(
        col("text"), scan_chunks, "head array<int>, tail array<int>"
    )
    seam = array_min(
        array_intersect("boundaries.tail", lead("boundaries.head").over(chunk_window))
    )
    no_missing_seams = every(col("seam").isNotNull()).over(chunk_window)
    return (
        chunks.select("key", "number", boundaries.alias("boundaries"))
        .select("key", "number", seam.alias("seam"))
        .select("key", "number", when(no_missing_seams, col("seam")).alias("seam"))
        .select(
            "key",
            "number",
            coalesce(lag("seam").over(chunk_window), lit(0)).alias("start"),
            (col("seam") + chunk_chars).alias("end"),
        )
    )


def _encode_spans(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text``, ``start`` and ``end`` with the token ``ids`` of the pre-tokens between the two offsets."""
    passthrough_schema = df.drop("text", "start", "end").schema

    def pre_tokenize_span(text: str, start: int, end: int) -> list[str]:
        pre_tokens = vocabulary.pre_tokens(text, start) if start < end else []
        excess_chars = len(text) - end
        while pre_tokens and excess_chars > 0:
            excess_chars -= len(pre_tokens.pop())
        return pre_tokens

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = vocabulary.piece_encoder()
        for batch_slice in (
            batch[bounds] for batch in batches for bounds in iter_slices(batch["text"])
        ):
            spans = zip(
                *(batch_slice[name].to_pylist() for name in ("text", "start", "end"))
            )
            ids = [encode(pre_tokenize_span(*span)) for span in spans]
            yield {name: batch_slice[name] for name in passthrough_schema.names} | {
                "ids": ids
            }

    return map_batches(df, encode_batches, f"{passthrough_schema.toDDL()}, ids binary")


def _encode_whole(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return _encode_spans(
        df.withColumns({"start": lit(0), "end": length("text")}), vocabulary
    )


def _encode_in_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    chunks = _split_into_chunks(texts, chunk_chars, overlap)
    spans = chunks.join(
        _find_chunk_boundaries(chunks, vocabulary, chunk_chars, overlap),
        ["key", "number"],
    )
    remaining_text = substring("text", col("start") + 1, chunk_chars - col("start"))
    spans = spans.withColumns(
        {"rest": when(isnull("end"), remaining_text), "end": coalesce("end", "start")}
    )
    reassembled = (
        _encode_spans(spans, vocabulary)
        .groupBy("key", "doc_id", "copies")
        .agg(sort_array(collect_list(struct("number", "ids", "rest"))).alias("parts"))
        .select(
            "doc_id",
            "copies",
            # array_join only accepts strings; casting to string and back preserves the bytes.
            array_join(col("parts.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("stitched"),
            array_join("parts.rest", "").alias("text"),
        )
    )
    return (
        _encode_whole(reassembled, vocabulary)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", concat("stitched", "ids").alias("ids"))
    )


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its full text, as little-endian unsigned 32-bit integers.

    The ids do not depend on ``chunk_chars`` or ``overlap``. Texts that fit in one chunk are not shuffled. The text
    after the last seam is encoded as a single span: the last chunk, or more if a pre-token spans an entire overlap.

    Returns one row per input row, including duplicates and rows with a null id. Null or empty text yields no tokens.
    Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    fits_one_chunk = octet_length("text") <= chunk_chars + overlap
    chunked = _encode_in_chunks(
        texts.filter(~fits_one_chunk), vocabulary, chunk_chars, overlap
    )
    return _encode_whole(texts.filter(fits_one_chunk), vocabulary).unionByName(chunked)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a binary column of token ids to bytes (empty for null). A partial sequence may not be valid UTF-8."""
    return apply_to_slices(coalesce(ids, lit(b"")), vocabulary.decode, "binary")
