"""Word-level super-k-mers: extraction, serialisation and duplicate window detection.

A window's minimiser is the minimum hash of its word n-grams. It depends only on the window's
content, so partitioning by minimiser co-locates identical windows. Adjacent windows usually share
a minimiser and are shuffled as one string, a super-k-mer (as in KMC 2; Deorowicz et al., 2015).
These helpers operate on a single batch or bucket; Spark handles the shuffle between them.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

# Row indices of the position matrix (``places``), which has one column per super-k-mer or window.
DOC_ID, CHECKSUM, START, N_WORDS = range(4)

_POSITION_BYTES = 4 * 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")


@dataclass(frozen=True)
class SuperKmers:
    """Super-k-mers stored as byte ranges of ``text``, with their minimisers and source positions.

    Every word in ``text`` is followed by exactly one space.
    """

    text: bytes
    byte_ranges: np.ndarray
    minimisers: np.ndarray
    places: np.ndarray

    def packed(
        self, indices: np.ndarray, compressor: zstandard.ZstdCompressor
    ) -> tuple[bytes, bytes]:
        """Serialise the selected super-k-mers into two compressed blocks: positions and words."""
        words = b"".join(
            [self.text[start:end] for start, end in self.byte_ranges[indices].tolist()]
        )
        # Group bytes of equal significance so that the integers compress better.
        byte_planes = (
            np.ascontiguousarray(self.places[:, indices].T, "<i8").view(np.uint8).T
        )
        return compressor.compress(byte_planes.tobytes()), compressor.compress(words)


def cut(batch: pa.RecordBatch, window: int, minimiser_length: int) -> SuperKmers:
    """Extract super-k-mers from a batch of ``doc_id``, ``checksum`` and binary ``text``."""
    texts = []
    hashes = [np.empty(0, np.uint64)]
    row_indices = []
    for row_index, value in enumerate(batch["text"]):
        if len(words := value.as_py().split()) >= window:
            texts.append(b" ".join(words))
            hashes.append(
                np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            )
            row_indices.append(row_index)
    text = b" ".join([*texts, b""])
    lengths = np.array([len(doc_hashes) for doc_hashes in hashes[1:]], np.int64)
    minimisers = _sliding_minima(
        _rolling_hashes(np.concatenate(hashes), minimiser_length),
        window - minimiser_length + 1,
    )
    doc_indices, offsets, starts = _index_windows(lengths, window)
    minimisers = minimisers[starts]
    first_windows = np.flatnonzero(
        (offsets == 0) | (minimisers != np.roll(minimisers, 1))
    )
    n_words = np.diff(first_windows, append=len(starts)) + window - 1
    source_rows = np.array(row_indices, np.int64)[doc_indices[first_windows]]
    doc_ids, checksums = (
        batch[name].to_numpy()[source_rows] for name in ("doc_id", "checksum")
    )
    word_ranges = np.column_stack(
        [starts[first_windows], starts[first_windows] + n_words]
    )
    positions = np.stack([doc_ids, checksums, offsets[first_windows], n_words])
    return SuperKmers(
        text,
        _find_word_offsets(text)[word_ranges],
        minimisers[first_windows].view(np.int64),
        positions,
    )


class Bucket:
    """Finds exact duplicate windows among the super-k-mers shuffled to one bucket."""

    def __init__(
        self,
        position_blocks: Iterable[bytes],
        word_blocks: Iterable[bytes],
        window: int,
    ):
        decompress = zstandard.ZstdDecompressor().decompress
        blocks = [
            np.frombuffer(decompress(block), np.uint8) for block in position_blocks
        ]
        byte_planes = np.hstack(
            [block.reshape(_POSITION_BYTES, -1) for block in blocks]
        )
        self._places = np.ascontiguousarray(byte_planes.T).view("<i8").T
        self._text = b"".join(map(decompress, word_blocks))
        self._window = window
        self._bounds = _find_word_offsets(self._text)
        self._owners, self._offsets, self._starts = _index_windows(
            self._places[N_WORDS], window
        )
        self._repeated = self._seen_in_earlier_documents()

    def repeated_stretches(self) -> list[np.ndarray]:
        """Return id, checksum, start and end of each run of windows seen in earlier documents."""
        is_duplicate = self._repeated
        is_kmer_start = self._offsets == 0
        first_windows = np.flatnonzero(
            is_duplicate & (is_kmer_start | ~np.roll(is_duplicate, 1))
        )
        last_windows = np.flatnonzero(
            is_duplicate & (np.roll(is_kmer_start, -1) | ~np.roll(is_duplicate, -1))
        )
        return self._located(first_windows, last_windows)

    def leading_windows(self) -> list[Sequence]:
        """Return id, checksum, start, end and words of each non-duplicate window.

        Only earlier documents in this bucket are considered.
        """
        indices = np.flatnonzero(~self._repeated)
        byte_starts, byte_ends = (
            self._bounds[self._starts[indices] + offset].tolist()
            for offset in (0, self._window)
        )
        words = [self._text[start:end] for start, end in zip(byte_starts, byte_ends)]
        return [*self._located(indices, indices), words]

    def _located(
        self, first_windows: np.ndarray, last_windows: np.ndarray
    ) -> list[np.ndarray]:
        positions = self._places[:, self._owners[first_windows]]
        starts = positions[START] + self._offsets[first_windows]
        return [
            positions[DOC_ID],
            positions[CHECKSUM],
            starts,
            starts + last_windows - first_windows + self._window,
        ]

    def _seen_in_earlier_documents(self) -> np.ndarray:
        """Flag windows seen in earlier documents: prefilter by hash, then sort by exact content."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._text)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._bounds) - 1, buffers)
        codes = words.dictionary_encode().indices.to_numpy()
        candidates = _find_duplicate_indices(
            _rolling_hashes(codes.astype(np.uint64), self._window)[self._starts]
        )
        window_codes = sliding_window_view(codes, self._window)[
            self._starts[candidates]
        ]
        keys = window_codes.view(f"V{codes.itemsize * self._window}").ravel()
        order = np.argsort(keys, kind="stable")
        candidates, keys = candidates[order], keys[order]
        is_duplicate = np.zeros(len(self._starts), bool)
        if len(candidates):
            group_starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            doc_ids = self._places[DOC_ID][self._owners[candidates]]
            group_sizes = np.diff(group_starts, append=len(candidates))
            is_duplicate[candidates] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, group_starts), group_sizes
            )
        return is_duplicate


def _find_word_offsets(text: bytes) -> np.ndarray:
    """Return each word's starting byte offset, followed by the end offset of the text."""
    return np.r_[0, np.flatnonzero(np.frombuffer(text, np.uint8) == _SPACE) + 1]


def _index_windows(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's segment index and local and global offsets in concatenated segments."""
    counts = lengths - window + 1
    segment_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    window_indices = np.arange(len(segment_indices), dtype=np.int32)
    offsets = (
        window_indices - (np.cumsum(counts) - counts).astype(np.int32)[segment_indices]
    )
    return segment_indices, offsets, window_indices + segment_indices * (window - 1)


def _rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash each run of ``length`` consecutive values."""
    hashes = np.zeros(max(len(values) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += values[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    minima = values[: max(len(values) - length + 1, 0)].copy()
    for offset in range(1, length):
        np.minimum(minima, values[offset : offset + len(minima)], out=minima)
    return minima


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(values)
    equals_next = np.diff(values[order]) == 0
    return order[np.r_[False, equals_next] | np.r_[equals_next, False]]
