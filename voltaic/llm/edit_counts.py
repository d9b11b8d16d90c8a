"""Token counts that follow edits without encoding whole texts again.

A text is held as leaves that end at white space, with a segment tree over
them: each node sums the characters and tokens below it.  An edit re-encodes the
leaves it touches (and the next one, if it joins two words across their border)
and updates the sums above them.  The leaves' lengths and tokens can be kept beside
the text, so that a later round of edits encodes no whole text either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.tokens import encoder

#: Characters after which a leaf ends at the next white space.
LEAF = 400
_LEAVES = regex.compile(rf"(?s).{{{LEAF}}}[^ \n]*+[ \n]?|.+")


class CountTree:
    """Characters and tokens of one text; ``count`` gives the tokens of each of several texts."""

    def __init__(self, text: str, count: Callable[[list[str]], list[int]], kept: tuple[list[int], list[int]] | None = None):
        """``kept`` holds the leaves' lengths and tokens, as an earlier tree of the same text gave them."""
        self.count, self.encoded = count, 0
        if kept is None:
            self._build(_LEAVES.findall(text) or [""])
        else:
            ends = np.cumsum(kept[0]).tolist()
            self._build([text[begin:end] for begin, end in zip([0, *ends], ends)], kept[1])

    def kept(self) -> tuple[list[int], list[int]]:
        """Length and tokens of each leaf; leaves that edits emptied are left out, but for one."""
        sums = self.sums[self.width:self.width + len(self.leaves)]
        sums = sums[sums[:, 0] > 0] if sums[:, 0].any() else sums[:1]
        return sums[:, 0].tolist(), sums[:, 1].tolist()

    def _build(self, leaves: list[str], tokens: list[int] | None = None) -> None:
        self.leaves, self.width = leaves, 1 << (len(leaves) - 1).bit_length()
        if tokens is None:
            tokens, self.encoded = self.count(leaves), self.encoded + sum(map(len, leaves))
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(leaves)] = list(zip(map(len, leaves), tokens, strict=True))
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level:2] + self.sums[level + 1:2 * level:2]
            level //= 2

    @property
    def tokens(self) -> int:
        """Tokens of the whole text."""
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if at >= begin + self.sums[node, 0] and self.sums[node + 1, 0]:
                begin += int(self.sums[node, 0])
                node += 1
        return node - self.width, begin

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.leaves[leaf] = text
        node = leaf + self.width
        change = np.array([len(text), tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on; places beyond the text mean its end."""
        size = int(self.sums[1, 0])
        at = min(max(at, 0), size)
        end = min(at + max(removed, 0), size)
        first, begin = self._find(at)
        last, last_begin = self._find(end)
        text = self.leaves[first][:at - begin] + inserted + self.leaves[last][end - last_begin:]
        while text and text[-1] not in " \n" and last + 1 < len(self.leaves):
            last += 1
            text += self.leaves[last]
        if len(text) > 8 * LEAF:  # split what has grown, keeping all other counts
            counts = self.sums[self.width:self.width + len(self.leaves), 1].tolist()
            new = _LEAVES.findall(text)
            self.encoded += len(text)
            self._build(self.leaves[:first] + new + self.leaves[last + 1:], counts[:first] + self.count(new) + counts[last + 1:])
            return
        self.encoded += len(text)
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "", 0)
        self._set(first, text, self.count([text])[0])


_COUNTS = "doc_id long, tokens_before long, tokens_after long, n_edits long, chars_built long, chars_encoded long"
_TREE = "text string, leaf_chars array<int>, leaf_tokens array<int>"


def _counter(tokenizer: str) -> Callable[[list[str]], list[int]]:
    """Counts tokens of texts; refuses tokenizers whose tokens reach over white space, as leaves are counted apart."""
    count = encoder(tokenizer).count
    for space in " \n":
        whole, *parts = count([f"word{space}word", f"word{space}", "word"])
        if whole != sum(parts):
            raise ValueError(f"{tokenizer} has tokens that begin with white space: texts can't be counted leaf by leaf")
    return count


def count_after_edits(docs: DataFrame, edits: DataFrame, tokenizer: str, keep_trees: bool = False) -> DataFrame:
    """Per document: doc_id, tokens before and after its edits, edits applied, characters encoded to build its tree and for its edits.

    ``docs`` has doc_id and text; ``edits`` has doc_id, seq, position, removed
    and inserted, positions in code points of the text as the edits before left
    it; other columns are ignored.  Edits apply in order of ``seq``, then of their
    other columns.  A null text is empty, a null number 0, a null insertion
    empty; edits of unknown documents are ignored.  ``doc_id`` is a key: of rows
    that repeat it, each gets the edits.

    With ``keep_trees`` the result also has the edited text and its leaves
    (leaf_chars, leaf_tokens).  Store it and pass it as ``docs`` for the next
    edits: texts that come with their leaves are not encoded again.
    """
    _counter(tokenizer)
    schema = f"{_COUNTS}, {_TREE}" if keep_trees else _COUNTS
    types = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())] * keep_trees

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = encoder(tokenizer).count
        names = [field.split()[0] for field in schema.split(", ")]

        def close() -> list[tuple]:
            rows = [(now, before, tree.tokens, n_edits, built, tree.encoded - built) for tree, before, built in trees]
            return [(*row, "".join(tree.leaves), *tree.kept()) for row, (tree, _, _) in zip(rows, trees)] if keep_trees else rows

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

        now, trees, n_edits = None, [], 0
        for batch in batches:
            rows = []
            for values in zip(*(batch[c] for c in ("doc_id", "is_edit", "position", "removed", "text", "leaf_chars", "leaf_tokens")), strict=True):
                doc_id, is_edit, position, removed, text, *leaves = (x.as_py() for x in values)
                if doc_id != now:
                    rows += close()
                    now, trees, n_edits = doc_id, [], 0
                if not is_edit:
                    tree = CountTree(text, count, None if None in leaves else leaves)
                    trees.append((tree, tree.tokens, tree.encoded))
                    continue
                n_edits += 1
                for tree, _, _ in trees:
                    tree.edit(position, removed, text)
            if rows:
                yield packed(rows)
        if trees:
            yield packed(close())

    zero, empty = F.lit(0).cast("long"), F.lit("")
    leaves = ["leaf_chars", "leaf_tokens"]
    known = leaves if {*leaves} <= {*docs.columns} else [F.lit(None).cast("array<int>").alias(c) for c in leaves]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(False).alias("is_edit"), zero.alias("seq"), zero.alias("position"),
                        zero.alias("removed"), F.coalesce("text", empty).alias("text"), *known)
    changes = edits.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.lit(True), *(F.coalesce(F.col(c).cast("long"), zero) for c in ("seq", "position", "removed")),
        F.coalesce("inserted", empty), *[F.lit(None).cast("array<int>")] * 2)
    order = ["doc_id", "is_edit", "seq", "position", "removed", "text"]
    return texts.union(changes).repartition("doc_id").sortWithinPartitions(*order).mapInArrow(run, schema)
