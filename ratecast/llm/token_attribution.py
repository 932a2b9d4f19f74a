"""Token counts of a document's sections, from one encoding of the whole text.

Encoding sections apart gives other tokens than encoding the document, so counts
would not add up.  Here the whole text is encoded once, and the character span of
every token is joined to the spans of the sections.  A token goes to the section
that holds most of its characters, in a tie to the earlier one.  Tokens that touch
no section are counted under section -1.  So counts add up to the document's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.tokens import encoder

COUNTS = "doc_id long, section int, start long, end long, n_tokens long"


def line_lengths(text: Column) -> Column:
    """Lengths of the lines of ``text``, each with the newline that ends it."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.length(x).cast("long") + 1)


def share_out(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Section of each token span, or -1; sections are sorted and don't overlap."""
    if not len(starts):
        return np.full(len(tokens), -1)
    first = np.searchsorted(ends, tokens[:, 0], side="right")
    last = np.searchsorted(starts, tokens[:, 1], side="left") - 1
    out = np.where(first <= last, first, -1)
    for k in np.flatnonzero(first < last).tolist():  # tokens that cross a boundary
        own = np.arange(first[k], last[k] + 1)
        held = np.minimum(ends[own], tokens[k, 1]) - np.maximum(starts[own], tokens[k, 0])
        out[k] = own[held.argmax()]
    return out


def section_tokens(docs: DataFrame, tokenizer: str, lengths: str = "lengths") -> DataFrame:
    """doc_id, section, start, end, n_tokens for adjoining sections of whole texts.

    ``lengths`` is an array column with the length of each section in code
    points, in order; the last one may reach beyond the text.  A null text has no
    row; an empty one has its empty section.  Repeated rows repeat.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, spans=True, plain_text=True)
        for rows in batches:
            documents, columns = [], []
            for i, (text, sizes) in enumerate(zip(rows["text"], rows["lengths"])):
                ends = np.minimum(np.cumsum(np.asarray(sizes, dtype=np.int64)), len(text))
                starts = np.concatenate([[0], ends[:-1]])[:len(ends)].astype(np.int64)
                real = np.flatnonzero(ends > starts)
                owner = share_out(encode.token_spans(text), starts[real], ends[real])
                counts = np.zeros(len(ends), dtype=np.int64)
                counts[real] = np.bincount(owner[owner >= 0], minlength=len(real))
                part = np.stack([np.arange(len(ends)), starts, ends, counts])
                if outside := int((owner < 0).sum()):
                    part = np.append(part, [[-1], [-1], [-1], [outside]], axis=1)
                documents.append(np.full(part.shape[1], i))
                columns.append(part)
            if columns:
                made = np.concatenate(columns, axis=1)
                names = rows["doc_id"].to_numpy()[np.concatenate(documents)]
                yield pd.DataFrame({"doc_id": names, "section": made[0], "start": made[1], "end": made[2], "n_tokens": made[3]})

    known = docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text", F.col(lengths).alias("lengths"))
    return known.mapInPandas(run, COUNTS)
