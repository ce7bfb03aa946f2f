"""A minimal acyclic finite-state transducer from words to token ids, stored as a flat, memory-mappable array.

Words with a common prefix share arcs. Each id is emitted on the earliest arc that determines it, so a state's remaining
output depends little on the path that reached it. Equivalent states are deduplicated, which lets words share suffixes
as well (Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers",
2001).
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tillmart.llm.tokens import ID_TYPE
from tillmart.llm.workers import build_binary_array, flatten_binary_array

# An arc label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_LABEL_COUNT = 257

_INT_DTYPE = np.dtype("<i8")


def compile_transducer(lexicon: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialize a transducer that maps each word to its token ids.

    The format starts with 64-bit integers: the start state, the arc count, each arc's ``state * 257 + label`` in
    ascending order, each arc's target, and the byte offsets of the arc outputs. The outputs follow.
    """
    state_ids: dict[tuple, int] = {(): 0}

    def build_state(words: list[bytes], depth: int) -> tuple[int, tuple[int, ...]]:
        """Return the state for the ``depth``-byte prefix shared by ``words``, and the common prefix of their ids."""
        branches = []
        for label, group in groupby(
            words, lambda word: word[depth] if depth < len(word) else _END_LABEL
        ):
            child = (
                (0, lexicon[next(group)])
                if label == _END_LABEL
                else build_state(list(group), depth + 1)
            )
            branches.append((label, *child))
        common_ids = commonprefix([ids for _, _, ids in branches]) if depth else ()
        arcs = tuple(
            sorted(
                (label, target, ids[len(common_ids) :])
                for label, target, ids in branches
            )
        )
        return state_ids.setdefault(arcs, len(state_ids)), common_ids

    start_state, _ = build_state(sorted(lexicon), 0)
    keys = [
        state * _LABEL_COUNT + label
        for state, arcs in enumerate(state_ids)
        for label, _, _ in arcs
    ]
    targets = [target for arcs in state_ids for _, target, _ in arcs]
    outputs = [ids for arcs in state_ids for _, _, ids in arcs]
    offsets = np.cumsum([0, *map(len, outputs)]) * ID_TYPE.itemsize
    index = np.fromiter(
        chain([start_state, len(keys)], keys, targets, offsets), _INT_DTYPE
    )
    return (
        index.tobytes() + np.fromiter(chain.from_iterable(outputs), ID_TYPE).tobytes()
    )


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share one copy."""

    def __init__(self, path: str):
        content = np.memmap(path, np.uint8, "r")
        self._start, self.arc_count = np.frombuffer(content, _INT_DTYPE, 2).tolist()
        index = np.frombuffer(content, _INT_DTYPE, 3 * self.arc_count + 3)
        self._keys, self._targets, offsets = np.split(
            index[2:], [self.arc_count, 2 * self.arc_count]
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content[index.nbytes :])]
        self._outputs = pa.Array.from_buffers(
            pa.large_binary(), self.arc_count, buffers
        )

    def translate(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each word's packed token ids (empty if unknown) and a mask of the words found in the lexicon.

        The traversal is vectorized: each iteration advances all words by one arc.
        """
        data, offsets = flatten_binary_array(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END_LABEL)
        offsets = offsets + np.arange(len(offsets))
        matched_arcs = np.full(len(labels), -1)
        positions = offsets[:-1]
        states = np.full(len(words), self._start)
        while len(positions) and self.arc_count:
            lookup_keys = states * _LABEL_COUNT + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), self.arc_count - 1
            )
            has_arc = self._keys[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[positions] != _END_LABEL)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        in_lexicon = matched_arcs[offsets[1:] - 1] >= 0
        label_counts = np.diff(offsets)
        ids, arc_offsets = flatten_binary_array(
            self._outputs.take(matched_arcs[np.repeat(in_lexicon, label_counts)])
        )
        return (
            build_binary_array(
                ids,
                arc_offsets[
                    np.concatenate([[0], np.cumsum(label_counts * in_lexicon)])
                ],
            ),
            in_lexicon,
        )
