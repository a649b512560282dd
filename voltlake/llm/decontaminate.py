"""Benchmark decontamination with a generalised suffix automaton over test items.

The words of all test items go into one automaton, whose states stand for the
distinct word sequences that occur in items. A document's words are streamed
through it once; after each word the automaton knows the longest sequence
ending there that also occurs in an item. A stretch is a leak when that length
reaches ``window`` words, or when it is a whole item of fewer words.

Test items are read in blocks of at most ``block_words`` words, so the
automaton sent to the tasks has a fixed size limit however many items there
are. Each further block costs one more pass over the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text import annotate, column, words_of
from voltlake.session import checkpoint_root

WINDOW = 10
BLOCK_WORDS = 150_000
MAX_COVERAGE = 0.5

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class ItemAutomaton:
    """Every word sequence of a set of items, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.window_items: dict[int, set] = {}
        whole: dict[int, set] = {}
        for item, words in items:
            state = 0
            for word in words:
                state = self.steps[state][word]
                at = state
                while self.length[at] >= window:
                    held = self.window_items.setdefault(at, set())
                    if item in held:
                        break
                    held.add(item)
                    at = self.link[at]
            if 0 < len(words) < window:
                whole.setdefault(state, set()).add(item)
        self._shorten_windows()
        self._collect_short(whole)

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after state ``last``; items share the states of shared sequences."""
        steps, link, length = self.steps, self.link, self.length
        found = steps[last].get(word)
        if found is not None and length[found] == length[last] + 1:
            return found
        if found is not None:
            return self._split(last, word, found)
        new = self._state({}, length[last] + 1)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at < 0:
            link[new] = 0
        else:
            found = steps[at][word]
            link[new] = found if length[found] == length[at] + 1 else self._split(at, word, found)
        return new

    def _state(self, steps: dict[bytes, int], length: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(0)
        return len(self.steps) - 1

    def _split(self, at: int, word: bytes, found: int) -> int:
        """Give the shorter sequences of state ``found`` a state of their own."""
        twin = self._state(dict(self.steps[found]), self.length[at] + 1)
        self.link[twin] = self.link[found]
        self.link[found] = twin
        while at >= 0 and self.steps[at].get(word) == found:
            self.steps[at][word] = twin
            at = self.link[at]
        return twin

    def _shorten_windows(self) -> None:
        """Per state, the items that hold the last ``window`` words of its sequences."""
        by_state = {}
        for state in self.window_items:
            at = state
            while self.length[self.link[at]] >= self.window:
                at = self.link[at]
            by_state[state] = frozenset(self.window_items[at])
        self.window_items = by_state

    def _collect_short(self, whole: dict[int, set]) -> None:
        """Per state, the short items that its sequences can end with: (words, items)."""
        self.short: list[tuple] = [()] * len(self.steps)
        if not whole:
            return
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            ends = self.short[self.link[state]]
            if state in whole:
                ends = ((self.length[state], frozenset(whole[state])), *ends)
            self.short[state] = ends

    def leaks(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Leaked stretches as sorted, disjoint (first, past last) word positions, and their items."""
        steps, link, length = self.steps, self.link, self.length
        window, short = self.window, self.short
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            step = steps[state].get(word)
            while step is None and state:
                state = link[state]
                matched = length[state]
                step = steps[state].get(word)
            if step is None:
                continue
            state = step
            matched += 1
            leaked = 0
            if matched >= window:
                leaked = matched
                items |= self.window_items[state]
            if short[state]:
                for n, held in short[state]:
                    if n <= matched:
                        leaked = max(leaked, n)
                        items |= held
            if leaked:
                first = at - leaked
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at))
        return spans, items


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list]:
    """The items' words in blocks of at most ``block_words`` words (or one longer item)."""
    block, size = [], 0
    rows = items.select(column(id_col).cast("string"), column(text_col).cast("binary"))
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text or b""))
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted, disjoint stretches that cover the same words."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` with each of these stretches of words replaced by a line break."""
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for first, end in spans:
        parts.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return b"\n".join([*parts, text[at:]])


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_leaked``, ``leak_items``, ``leak_spans`` and ``text_without_leaks``.

    ``n_leaked`` counts the words inside leaked stretches; ``leak_spans`` lists
    the stretches as word positions (first, past last, first, ...);
    ``leak_items`` has the ids, as strings, of the items they come from,
    sorted; ``text_without_leaks`` is null where nothing leaked. Null and
    empty texts, and an empty item table, give 0 and empty lists. Items
    without words are ignored; an item with a null id marks words but is not
    listed. Repeated rows are each judged alike. Existing columns with these
    names are replaced.
    """
    spark = docs.sparkSession
    fields = {
        "n_words": "long", "n_leaked": "long", "leak_items": "array<string>",
        "leak_spans": "array<int>", "text_without_leaks": "string",
    }
    earlier = ("leak_items", "leak_spans")
    names = [c for c in (docs.columns if keep is None else keep) if c not in fields]
    marked = docs
    blocks = item_blocks(items, item_id_col, item_text_col, block_words)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        automaton = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        first = marked is docs

        def per_task(automaton=automaton):
            leaks = automaton.value.leaks

            def one(text: bytes, items_before=(), spans_before=()) -> tuple:
                words = words_of(text)
                spans, found = leaks(words)
                spans = merged([*spans, *zip(spans_before[::2], spans_before[1::2])])
                return (
                    len(words),
                    sum(end - first for first, end in spans),
                    sorted({*found, *items_before} - {None}),
                    [p for s in spans for p in s],
                    without(text, spans).decode("utf-8", "replace") if spans else None,
                )

            return one

        if not first:
            # One automaton at a time: the earlier pass is finished and written first.
            checkpoint_root(spark)
            marked = marked.checkpoint()
        marked = annotate(
            marked, text_col, fields, per_task,
            keep=names if following is None else [*dict.fromkeys([*names, text_col])],
            also=() if first else earlier,
        )
        block = following
    return marked.select(*[column(c) for c in names], *fields)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    max_coverage: float = MAX_COVERAGE,
    **options,
) -> DataFrame:
    """Cut leaked stretches out of the texts; drop documents that mostly consist of them.

    A document goes when more than ``max_coverage`` of its words are leaked.
    All others stay, with the leaked stretches removed and the rest of the
    text untouched. Takes the options of ``find_leaks``; the columns are those
    of ``docs``. Null texts stay null.
    """
    found = find_leaks(docs, items, text_col, **options)
    kept = found.where(F.col("n_leaked") <= max_coverage * F.col("n_words"))
    text = F.coalesce("text_without_leaks", column(text_col))
    return kept.withColumn(text_col, text).select(*[column(c) for c in docs.columns])
