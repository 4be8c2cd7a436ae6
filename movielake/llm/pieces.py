"""Encoding of whole texts by their distinct blank-separated pieces.

Byte-pair tokenizers split a text before they merge, and no split part reaches
from a visible character over a blank.  So a piece (a blank and what follows up
to the next blank) has the same ids wherever it stands, and a batch of texts
needs each distinct piece encoded once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from movielake.llm.batches import gather, lists

#: Distinct pieces whose ids a task remembers between batches; beyond that it starts afresh.
REMEMBERED = 500_000

#: Bytes of text in one step: more find more of their pieces repeated.
STEP_BYTES = 4 << 20

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PieceEncoder:
    """Encodes texts with ``encode``, which maps an array of strings to their ids, end to end, and the number of ids of each."""

    def __init__(self, encode: Encode):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def texts(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; blanks join the piece after them, and the first piece of a text has none."""
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = split.flatten().dictionary_encode()
        where = flat.indices.to_numpy().astype(np.int64)
        first = np.zeros(len(where), bool)
        first[np.cumsum(counts) - counts] = True
        # A piece at the start of a text is encoded without a blank before it.
        opening = flat.dictionary.take(pa.array(where[first])).dictionary_encode()
        where[first] = len(flat.dictionary) + opening.indices.to_numpy()
        starts, lengths = self._pieces(pa.concat_arrays([pc.binary_join_element_wise("", flat.dictionary, " "), opening.dictionary]))
        sizes = lengths[where]
        ids = gather(self.ids, starts[where], sizes)
        return lists(ids, np.add.reduceat(sizes, np.cumsum(counts) - counts) if len(counts) else counts)

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.forget()
        at = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(pc.is_null(at)).unique()
        if len(new):
            ids, lengths = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.known = pa.concat_arrays([self.known, new])
            at = pc.index_in(pieces, value_set=self.known)
        index = at.to_numpy(zero_copy_only=False)
        return self.starts[index], self.lengths[index]
