"""The highest-ranked documents for each of a set of search texts.

Documents are searched in blocks. Within a block, each search term has an impact
list: the documents that hold it, those that gain most from it first. The lists
of a search are read from the top, in step. Each document met is looked up in
the other lists at once, which gives its full score and also its positions
there. The best position of a list is the last one up to which every position
has been seen, by reading or by looking up. No unseen document can score above
the sum of the impacts right behind the best positions, so reading stops as soon
as that sum lies strictly below the kth score (an equal one could win by its id).

Term statistics are counted over all documents first. Blocks keep only terms
that are searched for, so what a task holds is bounded by the block size and the
slice of search texts, and no term is ever gathered in one place.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.tables import written
from flowwatch.llm.words import LETTERS_AND_DIGITS

#: Characters of the search texts that are sent to the workers at a time.
SLICE = 1 << 19
#: Cells (documents times search terms) that a block may have.
CELLS = 1 << 23


def terms(text: str | None) -> list[bytes]:
    """Runs of letters and digits; only A-Z are lower-cased, and every character beyond ASCII counts as a letter."""
    return text.encode().translate(LETTERS_AND_DIGITS).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class ImpactLists:
    """The impact lists of one block: for each term a row of impacts and a row of positions, by document."""

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_terms: int, n_documents: int):
        order = np.lexsort((document, -impact, term))
        self.documents, self.impacts = document[order], impact[order]
        self.start = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.impact = np.zeros((n_terms, n_documents), np.int64)
        self.impact[term, document] = impact
        # A document that a list lacks has the position behind the list's end.
        self.position = np.repeat(np.diff(self.start).astype(np.int32)[:, None], n_documents, axis=1)
        self.position[term[order], self.documents] = np.arange(len(term)) - self.start[term[order]]

    def best(self, wanted: np.ndarray, k: int, step: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents (smaller number first among equals) for a set of terms, and their scores."""
        wanted = wanted[self.start[wanted] < self.start[wanted + 1]]
        start, size = self.start[wanted], self.start[wanted + 1] - self.start[wanted]
        seen = np.zeros(self.impact.shape[1], bool)
        # Seen positions of each list; the one behind the end is never reached.
        met = np.zeros((len(wanted), int(size.max(initial=0)) + 1), bool)
        rows, best = np.arange(len(wanted))[:, None], np.zeros(len(wanted), np.int64)
        top, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while (best < size).any():
            depth = np.arange(read, read + step)
            inside = depth < size[:, None]
            found = np.unique(self.documents[(start[:, None] + depth)[inside]])
            found = found[~seen[found]]
            read, step = read + step, 2 * step
            if len(found):
                seen[found] = True
                met[rows, self.position[wanted[:, None], found]] = True
                met[np.arange(len(wanted)), size] = False
                top = np.concatenate((top, found))
                scores = np.concatenate((scores, self.impact[wanted[:, None], found].sum(axis=0)))
                order = np.lexsort((top, -scores))[:k]
                top, scores = top[order], scores[order]
            best = met.argmin(axis=1)
            open_lists = best < size
            bound = self.impacts[(start + best)[open_lists]].sum()
            if len(top) == k and bound < scores[-1]:
                break
        return top, scores


def _slices(searches: DataFrame) -> Iterator[list[tuple]]:
    """Search texts a bounded slice at a time."""
    part, size = [], 0
    for row in searches.toLocalIterator():
        if part and size + len(row["text"] or "") > SLICE:
            yield part
            part, size = [], 0
        part.append((row["item"], row["text"]))
        size += len(row["text"] or "")
    yield part


def search(docs: DataFrame, searches: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each search text: item id, ``rank``, document id, ``score``.

    Equal scores go by ascending document id, rows without an id last. Only
    documents that share a term with the search are returned; null and empty
    texts have no terms. A document that stands in several rows is ranked as
    often; so is a search. Extra columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = searches.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = [_search_slice(rows, part, items.schema["item"].dataType.simpleString(), k) for part in _slices(items)]
    out = found[0]
    for x in found[1:]:
        out = out.unionByName(x)
    return out.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_slice(rows: DataFrame, searches: list[tuple], item_type: str, k: int) -> DataFrame:
    wanted = [list(dict.fromkeys(terms(text))) for _, text in searches]
    number = {x: i for i, x in enumerate(dict.fromkeys(chain.from_iterable(wanted)))}
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times, ends = [], [], [], [0]
            for text in batch.column(1).to_pylist():
                words = terms(text)
                tally = Counter(map(number.get, words))
                tally.pop(None, None)
                sizes.append(len(words))
                held.extend(tally)
                times.extend(tally.values())
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    counted = written(rows.mapInArrow(count, f"id {id_type}, n long, terms array<int>, times array<int>"), "terms")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = sum((np.bincount(b.column(0).flatten().to_numpy(), minlength=len(number)) for b in batches), np.zeros(len(number), np.int64))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(seen[held])], ["term", "n"])

    # One row for each term of the slice at most.
    held = counted.select("terms").mapInArrow(holding, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    weight = np.zeros(len(number), np.int64)
    weight[held["term"]] = [term_weight(total["documents"], int(n)) for n in held["n"]]
    asked = [(item, np.array([number[x] for x in own], np.int64)) for (item, _), own in zip(searches, wanted, strict=True) if own]
    size = max(256, CELLS // max(1, len(number)))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in _resized(batches, size):
            block = block[block["n"] > 0].sort_values("id", na_position="last", ignore_index=True)
            if not len(block):
                continue
            document = np.repeat(np.arange(len(block)), block["terms"].map(len))
            term, times = (np.concatenate(block[c].to_list()).astype(np.int64) for c in ("terms", "times"))
            lengths = 10 + 90 * block["n"].to_numpy(np.int64) * total["documents"] // total["terms"]
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[document]))
            lists = ImpactLists(term, document, impact, len(number), len(block))
            for at, (_, own) in enumerate(asked):
                top, scores = lists.best(own, k)
                if len(top):
                    yield pd.DataFrame({"at": at, "id": block["id"].take(top).to_numpy(), "score": scores})

    def in_one_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = list(rank(batches))
        if found:
            yield pd.concat(found, ignore_index=True)

    found = counted.mapInPandas(in_one_batch, f"at int, id {id_type}, score long").where("score > 0")
    order = Window.partitionBy("at").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = rows.sparkSession.createDataFrame([(at, item) for at, (item, _) in enumerate(asked)], f"at int, item {item_type}")
    return best.join(names, "at").select("item", "rank", "id", "score")


def _resized(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames of ``size`` rows."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        while len(batch):
            room = size - sum(map(len, rest))
            rest.append(batch.iloc[:room])
            batch = batch.iloc[room:]
            if sum(map(len, rest)) == size:
                yield pd.concat(rest, ignore_index=True)
                rest = []
    if rest:
        yield pd.concat(rest, ignore_index=True)
