"""Signature generation for the partition-based set similarity join (Deng, Li, Wen and Feng, PVLDB 2015).

Two sets that meet the similarity threshold differ in at most H shingles. Hash-partition the shingles into segments,
and allocate 0, 1 or 2 *units* to each segment of one set, H + 1 in total. By the pigeonhole principle, some segment has
fewer differences than units: it is equal in both sets, or it has two units and is equal after deleting one shingle.

Sets of similar size must use the same number of segments, so sizes are bucketed into bands. A pair is compared in the
band of its smaller set, so each set has a *placement* in every band in which it could find a match.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugewell.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_runs,
    lengths_to_run_ids,
)
from gaugewell.llm.batches import Columns
from gaugewell.llm.words import HASH_BITS, hash_shingles, split_words, count_hashes

BAND_REQUIREMENTS_SCHEMA = (
    "n_shingles bigint, needs array<struct<band: bigint, units: bigint>>"
)
FILLED_SEGMENTS_SCHEMA = "signature bigint, owner bigint"
INDEX_ENTRIES_SCHEMA = (
    "set_id bigint, band int, segment int, spare int, deleted boolean, signature bigint"
)

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = np.ceil(16 * 1.5 ** np.arange(48)).astype(np.int64)
# Extra segments beyond the minimum let a set skip those that are empty or contain only boilerplate.
_EXTRA_PERCENT = 15
_EXTRA_SEGMENTS = 3
_SHINGLES_PER_PRODUCT = 4096


class _BandPlacements(NamedTuple):
    text: np.ndarray
    band: np.ndarray
    units: np.ndarray
    segments: np.ndarray


class _Segments(NamedTuple):
    """The segments of all band placements. ``members`` holds their shingle hashes, concatenated in segment order."""

    place: np.ndarray
    number: np.ndarray
    size: np.ndarray
    signature: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class PigeonholeScheme:
    """Signature scheme for matching sets of ``width``-word shingles at a Jaccard similarity of at least ``percent``."""

    width: int
    percent: int

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingle_counts = count_hashes(
            *hash_shingles(split_words(pc.ascii_lower(texts)), self.width)
        )
        return shingle_counts.hashes, np.bincount(
            shingle_counts.texts, minlength=len(texts)
        )

    def _units(self, size: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
        max_match_size = np.where(
            size > upper_bound, upper_bound, size * 100 // self.percent
        )
        return (100 - self.percent) * (size + max_match_size) // (
            100 + self.percent
        ) + 1

    def _places(self, sizes: np.ndarray) -> _BandPlacements:
        min_band = np.searchsorted(_BAND_UPPER_BOUNDS * 100, sizes * self.percent)
        bands_per_text = np.where(
            sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_band + 1, 0
        )
        text_idx = lengths_to_run_ids(bands_per_text)
        band = concat_ranges(min_band, bands_per_text)
        upper_bound = _BAND_UPPER_BOUNDS[band]
        n_segments = (
            self._units(upper_bound, upper_bound) * (100 + _EXTRA_PERCENT) // 100
            + _EXTRA_SEGMENTS
        )
        return _BandPlacements(
            text_idx, band, self._units(sizes[text_idx], upper_bound), n_segments
        )

    def _partition(self, texts: pa.Array) -> tuple[_BandPlacements, _Segments]:
        """Partition each text's shingles into segments for each of its bands, and compute the segment signatures.

        A signature is a sum of hashes, so a shingle can be deleted by subtracting its hash.
        """
        hashes, sizes = self._sets(texts)
        placements = self._places(sizes)
        segment_offsets = lengths_to_offsets(placements.segments)
        n_shingles = sizes[placements.text]
        hashes = hashes[
            concat_ranges(lengths_to_offsets(sizes)[placements.text], n_shingles)
        ]
        buckets = (hashes >> HASH_BITS - 32) * np.repeat(
            placements.segments, n_shingles
        ) >> 32
        segment_sizes = np.bincount(
            np.repeat(segment_offsets[:-1], n_shingles) + buckets,
            minlength=segment_offsets[-1],
        )
        placement_idx = lengths_to_run_ids(placements.segments)
        segment_number = concat_ranges(0, placements.segments)
        members = mix64(hashes.view(np.uint64)).view(np.int64)
        empty_signature = mix64(
            (placements.band[placement_idx] << 32 | segment_number).view(np.uint64)
        ).view(np.int64)
        signature = empty_signature + reduce_runs(
            np.add, members, lengths_to_offsets(segment_sizes)
        )
        return placements, _Segments(
            placement_idx, segment_number, segment_sizes, signature, members
        )

    def needs(self, texts: pa.Array) -> pa.Array:
        """Return each text's set size and the units it must allocate per band, as ``BAND_REQUIREMENTS_SCHEMA``."""
        sizes = self._sets(texts)[1]
        placements = self._places(sizes)
        requirements = pa.StructArray.from_arrays(
            [placements.band, placements.units], ["band", "units"]
        )
        offsets = np.searchsorted(placements.text, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [sizes, pa.ListArray.from_arrays(offsets, requirements)],
            ["n_shingles", "needs"],
        )

    def filled_segments(self, batch: pa.RecordBatch) -> Columns:
        """Return the non-empty segments, as ``FILLED_SEGMENTS_SCHEMA``.

        ``owner`` is the text's ``fingerprint`` XOR the band.
        """
        placements, segments = self._partition(batch["text"])
        owners = batch["fingerprint"].to_numpy()[placements.text] ^ placements.band
        nonempty_idx = np.flatnonzero(segments.size)
        return {
            "signature": segments.signature[nonempty_idx],
            "owner": owners[segments.place[nonempty_idx]],
        }

    def index_entries(self, batch: pa.RecordBatch) -> Columns:
        """Return an entry for every segment and each of its single-shingle deletions, as ``INDEX_ENTRIES_SCHEMA``.

        ``spare`` is the number of units that the placement can leave unallocated, out of two per segment.
        """
        placements, segments = self._partition(batch["text"])
        deletion_segments = lengths_to_run_ids(segments.size)
        segment_idx = np.concatenate([np.arange(len(segments.size)), deletion_segments])
        placement_idx = segments.place[segment_idx]
        return {
            "set_id": batch["set_id"].to_numpy()[placements.text][placement_idx],
            "band": placements.band[placement_idx],
            "segment": segments.number[segment_idx],
            "spare": (2 * placements.segments - placements.units)[placement_idx],
            "deleted": np.arange(len(segment_idx)) >= len(segments.size),
            "signature": np.concatenate(
                [
                    segments.signature,
                    segments.signature[deletion_segments] - segments.members,
                ]
            ),
        }

    def shingle_set(self, text: str) -> set[tuple[bytes, ...]]:
        """Return a text's unhashed shingles, for exact verification of hash-based matches."""
        words = text.encode().lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def look_similar(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the text pairs that meet the threshold, comparing shingle hashes."""
        return self._reach_threshold(*self._sets(texts))

    def are_similar(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the text pairs that meet the threshold, comparing exact shingles."""
        shingle_ids = {}
        sets = [
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in self.shingle_set(text)
            ]
            for text in texts.to_pylist()
        ]
        return self._reach_threshold(
            np.concatenate(sets), np.array([len(members) for members in sets])
        )

    def _reach_threshold(self, members: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        _, inverse, doc_freq = np.unique(
            members, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[inverse] > 1
        rows = lengths_to_run_ids(sizes)[is_shared]
        columns = np.cumsum(doc_freq > 1)[inverse[is_shared]] - 1
        intersection_sizes = np.zeros((len(sizes), len(sizes)))
        for block_start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
            in_block = (columns >= block_start) & (
                columns < block_start + _SHINGLES_PER_PRODUCT
            )
            incidence = np.zeros(
                (len(sizes), columns[in_block].max() - block_start + 1), np.float32
            )
            incidence[rows[in_block], columns[in_block] - block_start] = 1
            intersection_sizes += incidence @ incidence.T
        return (100 + self.percent) * intersection_sizes >= self.percent * np.add.outer(
            sizes, sizes
        )
