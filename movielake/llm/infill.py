"""Turns texts into fill-in-the-middle examples, and back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from movielake.llm.batches import lists, steps

#: What stands before the prefix, the suffix and the middle in an example.
MARKS = ("<P>", "<S>", "<M>")


def lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of all texts, each with the newline that ends it, and the text that each comes from."""
    split = pc.split_pattern(texts, "\n")
    parents = pc.list_parent_indices(split).to_numpy()
    last = np.diff(parents, append=len(texts)) > 0
    flat = pc.binary_join_element_wise(split.flatten(), pc.if_else(pa.array(last), "", "\n"), "")
    # After a text's last newline there is no further line.
    filled = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(filled), parents[filled.to_numpy(zero_copy_only=False)]


def rearrange(texts: pa.Array, draws: list[np.ndarray], share: int, spm_share: int) -> list[pa.Array]:
    """Number of lines, form, code points of prefix and middle, and example of every text; ``draws`` are four random numbers for each."""
    flat, parents = lines(texts)
    counts = np.bincount(parents, minlength=len(texts))
    ordinals = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, second = draws[0] % (counts + 1), draws[1] % (counts + 1)
    roles = (ordinals >= np.minimum(first, second)[parents]).astype(int) + (ordinals >= np.maximum(first, second)[parents])
    prefix, middle, suffix = (pc.binary_join(lists(flat.filter(pa.array(roles == role)), np.bincount(parents[roles == role], minlength=len(texts))), "") for role in range(3))
    plain = (counts == 0) | (draws[2] % 100 >= share)
    for mark in MARKS:
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    whole, spm = pa.array(plain), pa.array(draws[3] % 100 < spm_share)
    p, s, m = MARKS
    opening = pc.if_else(spm, pc.binary_join_element_wise(s, suffix, p, prefix, ""), pc.binary_join_element_wise(p, prefix, s, suffix, ""))
    examples = pc.if_else(whole, texts, pc.binary_join_element_wise(opening, m, middle, ""))
    sizes = [pc.if_else(whole, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return [pa.array(counts), pc.if_else(whole, "plain", pc.if_else(spm, "spm", "psm")), *sizes, examples]


def transform(docs: DataFrame, seed: str, share: int = 100, spm_share: int = 50) -> DataFrame:
    """Cuts every text at two line ends and moves the middle to its end.

    The cuts and the form are drawn from a hash of ``seed`` and doc_id, so a
    document gives the same example in every run.  ``share`` percent of texts
    are rearranged; of these ``spm_share`` percent start with the suffix (spm),
    the others with the prefix (psm).  The rest stay as they are (plain), and so
    do empty texts and those that hold one of the marks.

    One row for each document, repeated rows included: doc_id, n_lines, form,
    prefix_chars and middle_chars (null if plain) and text, the example.  A null
    text is an empty one, and a null doc_id counts as an empty string in the
    hash.  A text is worked on whole, whatever its length; no documents give no
    rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            draws = [batch[f"draw{i}"].to_numpy() for i in range(4)]
            columns = rearrange(batch["text"], draws, share, spm_share)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "text"])

    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *draws)
    return texts.mapInArrow(run, "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: str = "text", form: str = "form") -> F.Column:
    """The text that an example was made of, as a column of the example and its form."""
    # A rearranged text holds no marks of its own, so the marks cut it in three, after an empty start.
    parts = F.split(text, "|".join(rf"\Q{mark}\E" for mark in MARKS), -1)
    prefix, suffix = F.when(F.col(form) == "psm", parts[1]).otherwise(parts[2]), F.when(F.col(form) == "psm", parts[2]).otherwise(parts[1])
    return F.when(F.col(form) == "plain", F.col(text)).otherwise(F.concat(prefix, parts[3], suffix))
