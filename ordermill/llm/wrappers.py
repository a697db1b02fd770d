"""Main-text extraction by wrapper induction.

Spark hash-partitions each host's pages into panels (buckets of a few dozen pages), which distributes large hosts
without sampling. The DOM trees of a panel are aligned into one wrapper by simple tree matching (Yang, 1991), and the
wrappers are merged hierarchically into one per host. Spark then counts each slot's texts across the host. Slots whose
text is constant across pages are template; slots whose text varies are content. An article's plain prose maps to few
slots, so it is classified per block: a block that is constant across the host's articles is boilerplate (a "notice").

Adverts, menus and comments also vary, so a varying slot is still template if its markup marks it as boilerplate or it
is mostly links. A page's text is extracted from the single region where the remaining slots' weight is concentrated.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill.functions.columns import union_all
from ordermill.llm.corpus import clean_text, store
from ordermill.llm.dom import HEADINGS, TEXT, Node, parse_page
from ordermill.llm.urls import url_host

# A text is constant if it is on this fraction of a slot's pages. A slot is template if this fraction of its text is constant.
_CONSTANT_SHARE = 0.8

# Minimum pages for shared prose to count as boilerplate, since two pages may just be versions of the same article.
_NOTICE_PAGES = 3

# Consecutive siblings with one of these tags map to a single slot, since their count varies between pages.
_REPEATING_TAGS = frozenset({TEXT, "p", "li", "tr", "dt", "dd"})
_PROSE_TAGS = (
    _REPEATING_TAGS
    | HEADINGS
    | {
        "blockquote",
        "dl",
        "figcaption",
        "figure",
        "ol",
        "pre",
        "table",
        "td",
        "th",
        "ul",
    }
)

_BLOCK_FIELDS = ("slot", "text_hash", "chars", "link_chars", "is_prose")
_OUTLINES_SCHEMA = (
    "host string, panels long, panel long, outline string, slots array<long>"
)

Run = list[Node]


@dataclass(slots=True, eq=False)
class Slot:
    """A wrapper node, with the texts and statistics of the page nodes aligned to it."""

    tag: str
    label: str
    children: list[Slot] = field(default_factory=list)
    texts: dict[int, set[str]] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0
    is_prose: bool = False
    # Mean characters per page for a content slot, or 0 for a template slot.
    weight: float = 0.0


# Each step holds an unmatched slot, an unmatched run of nodes, or a matched pair with the alignment of their children.
Alignment = list[tuple[Slot | None, Run | None, "Alignment | None"]]


def _group_sibling_runs(parents: Run) -> list[Run]:
    children = (child for parent in parents for child in parent.children)
    return [
        list(run)
        for _, run in groupby(
            children, lambda node: node.label if node.tag in _REPEATING_TAGS else node
        )
    ]


class _PackedRuns:
    """Rows of sibling runs flattened into one array for vectorized matching against a slot.

    Each row is stored as a sentinel cell followed by its runs in reverse order. A line of the dynamic programming (DP)
    table holds, per cell, the maximum matching score between the slots so far and the row's suffix starting at that run.
    """

    def __init__(self, rows: Sequence[Sequence[Run]]) -> None:
        self._cells = [run for row in rows for run in (None, *reversed(row))]
        widths = [len(row) + 1 for row in rows]
        self._ends = np.cumsum(widths) - 1
        # Offset each row's scores well above the previous row's, so the cumulative maximum never crosses rows.
        self.first_line = np.repeat(np.arange(len(rows), dtype=np.int64) << 32, widths)
        label_indices = defaultdict(list)
        text_indices = defaultdict(list)
        for index, run in enumerate(self._cells):
            if run:
                label_indices[run[0].label].append(index)
                text_indices[run[0].text].append(index)
        self._with_label = {
            label: np.array(indices) for label, indices in label_indices.items()
        }
        self._with_text = {
            text: np.array(indices) for text, indices in text_indices.items()
        }
        self._below: dict[str, _PackedRuns] = {}

    def next_line(
        self, scores: np.ndarray, slot: Slot
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the DP line after prepending ``slot``, and a mask of the cells where matching it is optimal."""
        match_scores = np.full_like(scores, -1)
        if (indices := self._with_label.get(slot.label)) is not None:
            match_scores[indices] = scores[indices - 1] + 1
            for text in self._with_text.keys() & set().union(*slot.texts.values()):
                match_scores[self._with_text[text]] += 1
            if slot.children:
                if slot.label not in self._below:
                    self._below[slot.label] = _PackedRuns(
                        [_group_sibling_runs(self._cells[index]) for index in indices]
                    )
                match_scores[indices] += self._below[slot.label].sizes(slot.children)
        scores = np.maximum.accumulate(np.maximum(scores, match_scores))
        return scores, match_scores == scores

    def sizes(self, slots: Sequence[Slot]) -> np.ndarray:
        """Return each row's maximum matching score against ``slots``."""
        scores = self.first_line
        for slot in reversed(slots):
            scores, _ = self.next_line(scores, slot)
        return (scores - self.first_line)[self._ends]


def _find_matched_pairs(
    slots: Sequence[Slot], runs: Sequence[Run]
) -> list[tuple[int, int]]:
    """Return the (slot index, run index) pairs of the maximum matching."""
    index_by_label = {slot.label: i for i, slot in enumerate(slots)}
    pairs = [
        (index_by_label[run[0].label], j)
        for j, run in enumerate(runs)
        if run[0].label in index_by_label
    ]
    # Fast path: if no candidate pairs conflict, they all belong to the maximum matching.
    if len(index_by_label) == len(slots) and all(
        prev[0] < curr[0] for prev, curr in pairwise(pairs)
    ):
        return pairs

    # Store only two bits per DP cell for backtracking: whether to match and, if not, whether the slot can be skipped.
    packed_runs = _PackedRuns([runs])
    scores, choices = packed_runs.first_line, []
    for slot in reversed(slots):
        next_scores, is_match = packed_runs.next_line(scores, slot)
        choices.append(
            np.packbits([is_match[::-1], (next_scores == scores)[::-1]], axis=1)
        )
        scores = next_scores

    pairs, j = [], 0
    for i, choice in enumerate(reversed(choices)):
        is_match, can_skip = np.unpackbits(choice, axis=1)
        while not (is_match[j] or can_skip[j]):
            j += 1
        if is_match[j]:
            pairs.append((i, j))
            j += 1
    return pairs


def _align_unmatched(slots: Sequence[Slot], runs: Sequence[Run]) -> Alignment:
    """Merge unmatched slots and runs by label, so nodes that never share a page are ordered consistently across panels."""
    old = [(slot, None, None) for slot in slots]
    new = [(None, run, None) for run in runs]
    return (
        list(heapq.merge(old, new, key=lambda step: (step[0] or step[1][0]).label))
        if old and new
        else old + new
    )


def align(slots: Sequence[Slot], runs: Sequence[Run]) -> tuple[int, Alignment]:
    """Return the best score and alignment preserving labels, ancestry and order. Previously seen text scores double."""
    total, steps, next_slot, next_run = 0, [], 0, 0
    for i, j in _find_matched_pairs(slots, runs):
        slot, run = slots[i], runs[j]
        if slot.tag == TEXT:
            score = any(run[0].text in seen for seen in slot.texts.values())
            child_steps = []
        else:
            score, child_steps = align(slot.children, _group_sibling_runs(run))
        steps += [
            *_align_unmatched(slots[next_slot:i], runs[next_run:j]),
            (slot, run, child_steps),
        ]
        total = total + score + 1
        next_slot = i + 1
        next_run = j + 1
    return total, steps + _align_unmatched(slots[next_slot:], runs[next_run:])


class Wrapper:
    """The merged DOM tree of a set of pages. Unmatched nodes become new slots."""

    def __init__(self, pages: Sequence[Node]) -> None:
        self.slot_of: dict[Node, Slot] = {}
        self.top: list[Slot] = []
        # Pages with identical text share an id, since duplicates give no information about which slots vary.
        page_ids: dict[tuple[str, ...], int] = {}
        for page in pages:
            page_id = page_ids.setdefault(
                tuple(leaf.text for leaf in _leaves(page)), len(page_ids)
            )
            self.top = self._absorb(align(self.top, [[page]])[1], page_id)
        for slot in self.top:
            _assign_weights(slot, in_article=False, is_prose=False)

    def _absorb(self, steps: Alignment, page_id: int) -> list[Slot]:
        slots = []
        for slot, run, child_steps in steps:
            if slot is None:
                slot = Slot(run[0].tag, run[0].label)
                child_steps = [
                    (None, child, None) for child in _group_sibling_runs(run)
                ]
            for node in run or ():
                self.slot_of[node] = slot
                if node.text:
                    slot.texts.setdefault(page_id, set()).add(node.text)
                    slot.chars += len(node.text)
                    slot.link_chars += node.link_chars
            if child_steps:
                slot.children = self._absorb(child_steps, page_id)
            slots.append(slot)
        return slots

    def main_text(self, page: Node) -> str:
        """Extract the main text of one of the wrapper's pages, assuming the wrapper covers the whole host."""
        return _extract_page_text(page, self.slot_of, self._notices)

    @cached_property
    def _notices(self) -> set[int]:
        """Hashes of the prose blocks that are constant across the pages' articles, regardless of position."""
        slots = {slot for slot in self.slot_of.values() if slot.is_prose}
        page_texts = {
            (page_id, text)
            for slot in slots
            for page_id, texts in slot.texts.items()
            for text in texts
        }
        min_pages = max(
            _CONSTANT_SHARE * len({page_id for page_id, _ in page_texts}), _NOTICE_PAGES
        )
        return {
            _hash(text)
            for text, count in Counter(text for _, text in page_texts).items()
            if count >= min_pages
        }


def _extract_page_text(
    page: Node, slot_of: Mapping[Node, Slot], notice_hashes: set[int]
) -> str:
    slot_of = {leaf: slot_of[leaf] for leaf in _leaves(page)}
    slot_of |= {
        leaf: Slot(TEXT, TEXT)
        for leaf in slot_of
        if slot_of[leaf].is_prose and _hash(leaf.text) in notice_hashes
    }
    return "\n\n".join(
        leaf.text
        for leaf in _leaves(_find_content_region(page, slot_of))
        if slot_of[leaf].weight
    )


def _find_content_region(node: Node, slot_of: Mapping[Node, Slot]) -> Node:
    """Return the highest-weight article, or else descend while one container has most content and no prose siblings."""

    def subtree_weight(subtree: Node) -> float:
        return sum(
            slot.weight
            for slot in dict.fromkeys(slot_of[leaf] for leaf in _leaves(subtree))
        )

    articles = [
        article for article in _find(node, "article") if subtree_weight(article)
    ]
    if articles:
        return max(articles, key=subtree_weight)
    while weights := {
        child: weight for child in node.children if (weight := subtree_weight(child))
    }:
        best = max(weights, key=weights.get)
        siblings = [child for child in weights if child is not best]
        is_content = (
            child.tag in _PROSE_TAGS or child.label == best.label or _find(child, "h1")
            for child in siblings
        )
        if (
            best.tag == TEXT
            or 3 * weights[best] < 2 * sum(weights.values())
            or any(is_content)
        ):
            break
        node = best
    return node


def _find(node: Node, tag: str) -> list[Node]:
    """Return the outermost nodes with the given tag, skipping boilerplate subtrees."""
    if node.furniture:
        return []
    return (
        [node]
        if node.tag == tag
        else [found for child in node.children for found in _find(child, tag)]
    )


def _leaves(node: Node) -> list[Node]:
    return _find(node, TEXT)


def _assign_weights(slot: Slot, in_article: bool, is_prose: bool) -> None:
    """Recursively weight slots as content or template. Plain article prose is content; notices are filtered separately."""
    slot.is_prose = is_prose
    if slot.texts:
        page_counts = Counter(text for texts in slot.texts.values() for text in texts)
        min_pages = max(_CONSTANT_SHARE * len(slot.texts), 2)
        chars = sum(len(text) * count for text, count in page_counts.items())
        constant_chars = sum(
            len(text) * count
            for text, count in page_counts.items()
            if count >= min_pages
        )
        varies = (
            constant_chars < _CONSTANT_SHARE * chars
            and 2 * slot.link_chars <= slot.chars
        )
        slot.weight = chars / len(slot.texts) if varies or is_prose else 0.0
    in_article = slot.tag == "article" or (
        in_article and (slot.label == slot.tag or slot.tag not in _PROSE_TAGS)
    )
    for child in slot.children:
        _assign_weights(
            child,
            in_article,
            in_article and (slot.tag in _PROSE_TAGS or slot.tag == "article"),
        )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _serialize_wrapper(wrapper: Wrapper) -> tuple[str, dict[Slot, int]]:
    """Return the wrapper's outline (page-format JSON with each slot's most frequent text) and its slot ids."""
    slot_ids: dict[Slot, int] = {}

    def serialize(slot: Slot) -> list:
        if slot.tag != TEXT:
            return [slot.label, [serialize(child) for child in slot.children]]
        page_counts = Counter(text for texts in slot.texts.values() for text in texts)
        return [
            slot_ids.setdefault(slot, len(slot_ids)),
            max(sorted(page_counts), key=page_counts.get),
        ]

    return json.dumps(serialize(wrapper.top[0]), ensure_ascii=False), slot_ids


def _pack(
    node: Node, slot_of: Mapping[Node, Slot], slot_ids: Mapping[Slot, int]
) -> list:
    """Serialize a tree without boilerplate nodes: elements as ``[label, children]``, leaves as ``[slot_id, text]``."""
    if node.tag == TEXT:
        return [slot_ids[slot_of[node]], node.text]
    return [
        node.label,
        [
            _pack(child, slot_of, slot_ids)
            for child in node.children
            if not child.furniture
        ],
    ]


def _unpack(packed: str) -> tuple[Node, dict[Node, int]]:
    """Deserialize a tree and return it with the slot ids of its leaves, in document order."""
    slot_ids: dict[Node, int] = {}

    def deserialize(head: str | int, body: list | str) -> Node:
        if isinstance(head, str):
            return Node(
                head.partition(" ")[0], head, [deserialize(*child) for child in body]
            )
        leaf = Node(TEXT, TEXT, text=body)
        slot_ids[leaf] = head
        return leaf

    return deserialize(*json.loads(packed)), slot_ids


def _blocks(
    node: Node, slot_of: Mapping[Node, Slot], slot_ids: Mapping[Slot, int]
) -> list[tuple[int, ...]]:
    if node.tag != TEXT:
        return [
            block
            for child in node.children
            for block in _blocks(child, slot_of, slot_ids)
        ]
    slot = slot_of[node]
    return [
        (
            slot_ids[slot],
            _hash(node.text),
            len(node.text),
            node.link_chars,
            int(slot.is_prose),
        )
    ]


def _align_panel(pages: pa.Table) -> pa.Table:
    """Return each page's index (``place``) and text ``blocks``. Only the first row has the panel's outline and ``trees``."""
    pages = pages.sort_by([("page_id", "ascending"), ("html", "ascending")])
    trees = [parse_page(html) for html in pages["html"].to_pylist()]
    wrapper = Wrapper(trees)
    outline, slot_ids = _serialize_wrapper(wrapper)
    packed = "\n".join(
        json.dumps(_pack(tree, wrapper.slot_of, slot_ids), ensure_ascii=False)
        for tree in trees
    )
    null_padding = [None] * (len(trees) - 1)
    block_type = pa.struct(dict.fromkeys(_BLOCK_FIELDS, pa.int64()))
    return pa.table(
        {
            **{
                name: pages[name]
                for name in ("page_id", "url", "host", "panels", "panel")
            },
            "outline": [outline, *null_padding],
            "slots": pa.array(
                [list(slot_ids.values()), *null_padding], pa.list_(pa.int64())
            ),
            "trees": [zlib.compress(packed.encode()), *null_padding],
            "place": list(range(len(trees))),
            "page_hash": [
                _hash("\n".join(leaf.text for leaf in _leaves(tree))) for tree in trees
            ],
            "blocks": pa.array(
                [_blocks(tree, wrapper.slot_of, slot_ids) for tree in trees],
                pa.list_(block_type),
            ),
        }
    )


def _merge_outlines(panels: pa.Table) -> pa.Table:
    """Map each panel's ``slots`` to their ids in the merged wrapper. Only the first row has the merged outline."""
    panels = panels.sort_by("panel")
    trees, panel_leaves = zip(*map(_unpack, panels["outline"].to_pylist()))
    wrapper = Wrapper(trees)
    outline, slot_ids = _serialize_wrapper(wrapper)
    slots = [
        [slot_ids[wrapper.slot_of[leaf]] for leaf in leaves] for leaves in panel_leaves
    ]
    outlines = pa.array([outline] + [None] * (len(trees) - 1))
    merged = panels.select(["host", "panels", "panel"]).append_column(
        "outline", outlines
    )
    return merged.append_column("slots", pa.array(slots, pa.list_(pa.int64())))


def _map_host_slots(outlines: DataFrame, max_panels: int, fan_in: int) -> DataFrame:
    """Map the ``slots`` of each ``host`` and ``panel`` to their ids in the host-level wrapper."""
    slot_map = outlines.select("host", "panel", "slots")
    span = 1
    while span < max_panels:
        to_merge = outlines.filter(col("panels") > span).withColumn(
            "group", floor(col("panel") / fan_in)
        )
        merged = store(
            to_merge.groupBy("host", "group").applyInArrow(
                _merge_outlines, _OUTLINES_SCHEMA
            ),
            "merged-wrappers",
        )
        remapping = merged.selectExpr("host", "panel AS part", "slots AS moves")
        joined = slot_map.withColumn("part", floor(col("panel") / span)).join(
            remapping, ["host", "part"], "left"
        )
        slot_map = joined.selectExpr(
            "host",
            "panel",
            "transform(slots, slot -> coalesce(moves[slot], slot)) AS slots",
        )
        outlines = merged.filter("outline IS NOT NULL").withColumn(
            "panel", floor(col("panel") / fan_in)
        )
        span *= fan_in
    return store(slot_map, "host-slots")


def _compute_host_weights(blocks: DataFrame) -> DataFrame:
    """Compute the ``weight`` per ``host`` and ``slot`` by applying the :func:`_assign_weights` rule to host-level counts."""
    page_count = count_distinct("page_hash")
    slot_stats = blocks.groupBy("host", "slot").agg(
        page_count.alias("pages"),
        expr("2 * sum(link_chars) > sum(chars) AS is_links"),
        expr("max(is_prose) = 1 AS is_prose"),
    )
    text_counts = blocks.groupBy("host", "slot", "text_hash", "chars").agg(
        page_count.alias("holders")
    )
    # Pre-aggregate texts by page count, so even the largest slot contributes few rows to the join.
    histogram = text_counts.groupBy("host", "slot", "holders").agg(
        expr("sum(chars * holders) AS chars")
    )
    is_constant = col("holders") >= greatest(_CONSTANT_SHARE * col("pages"), lit(2))
    chars = F.sum("chars")
    constant_chars = F.sum(when(is_constant, col("chars")).otherwise(0))
    varies = (constant_chars < _CONSTANT_SHARE * chars) & ~col("is_links")
    weight = when(varies | col("is_prose"), chars / col("pages")).otherwise(0.0)
    weights = (
        histogram.join(slot_stats, ["host", "slot"])
        .groupBy(*slot_stats.columns)
        .agg(weight.alias("weight"))
    )
    return store(weights.select("host", "slot", "is_prose", "weight"), "slot-weights")


def _find_host_notices(aligned: DataFrame) -> DataFrame:
    """Return the hash (``notice``) of each prose block that is constant across the articles of its ``host``."""
    prose = aligned.select("host", "page_hash", inline("blocks")).filter("is_prose = 1")
    page_count = count_distinct("page_hash")
    host_counts = store(
        prose.groupBy("host").agg(page_count.alias("pages")), "host-articles"
    )
    text_counts = prose.groupBy("host", col("text_hash").alias("notice")).agg(
        page_count.alias("holders")
    )
    candidates = text_counts.filter(col("holders") >= _NOTICE_PAGES).join(
        host_counts, "host"
    )
    return store(
        candidates.filter(col("holders") >= _CONSTANT_SHARE * col("pages")).select(
            "host", "notice"
        ),
        "notices",
    )


def _extract_panel_texts(pages: pa.Table, verdicts: pa.Table) -> pa.Table:
    """Extract a panel's page texts. Each ``verdicts`` row has a ``notice`` or maps a local ``number`` to a host ``slot``."""
    notice_hashes = set(verdicts["notice"].drop_null().to_pylist())
    slot_rows = [row for row in verdicts.to_pylist() if row["notice"] is None]
    host_slots = {
        row["slot"]: Slot(TEXT, TEXT, is_prose=row["is_prose"], weight=row["weight"])
        for row in slot_rows
    }
    panel_slots = {row["number"]: host_slots[row["slot"]] for row in slot_rows}
    trees = zlib.decompress(pages["trees"].drop_null()[0].as_py()).decode().split("\n")
    texts = [
        _extract_page_text(
            page,
            {leaf: panel_slots[slot_id] for leaf, slot_id in slot_ids.items()},
            notice_hashes,
        )
        for page, slot_ids in (
            _unpack(trees[index]) for index in pages["place"].to_pylist()
        )
    ]
    return pages.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def extract_main_text(pages: DataFrame, pages_per_panel: int = 32) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its length in code points (``n_chars``) for every row.

    Blocks are in document order, separated by a blank line, with whitespace collapsed within each block. A null or
    empty ``html`` yields empty text, and malformed markup is parsed best-effort. Pages without a host are grouped as
    one host. A single-page host has no constant slots, so only markup and link density are used. Duplicate rows are
    preserved, ids may be null, other columns are ignored, and empty input yields empty output.
    """
    with_host = pages.select(
        "page_id",
        "url",
        clean_text("html").alias("html"),
        url_host(col("url")).alias("host"),
    )
    hosts = store(
        with_host.groupBy("host").agg(
            ceil(F.count("*") / pages_per_panel).alias("panels")
        ),
        "host-panels",
    )
    # Hashing the id alone would distribute a host evenly; the URL and HTML prevent skew when ids are null.
    bucketed = with_host.join(hosts, "host").withColumn(
        "panel", pmod(xxhash64("page_id", "url", "html"), "panels")
    )
    block_ddl = ", ".join(f"{name} long" for name in _BLOCK_FIELDS)
    extra_fields = StructType.fromDDL(
        f"{_OUTLINES_SCHEMA}, trees binary, place long, page_hash long, blocks array<struct<{block_ddl}>>"
    )
    schema = StructType([*pages.select("page_id", "url").schema, *extra_fields])
    # Align the panels in two batches, so only half of the HTML is in shuffle files at a time.
    batches = (
        bucketed.filter(pmod(xxhash64("host", "panel"), 2) == n).groupBy(
            "host", "panel"
        )
        for n in range(2)
    )
    aligned = union_all(
        [
            store(batch.applyInArrow(_align_panel, schema), "aligned-pages")
            for batch in batches
        ]
    )

    outlines = aligned.filter("outline IS NOT NULL").select(
        "host", "panels", "panel", "outline", "slots"
    )
    slot_map = _map_host_slots(
        outlines, hosts.agg(F.max("panels")).first()[0] or 0, max(pages_per_panel, 2)
    )
    remapped = transform(
        "blocks", lambda block: block.withField("slot", col("slots")[block["slot"]])
    )
    blocks = (
        aligned.drop("slots")
        .join(slot_map, ["host", "panel"])
        .select("host", "page_hash", inline(remapped))
    )

    slots = slot_map.select(
        "host", "panel", posexplode("slots").alias("number", "slot")
    )
    weights = slots.join(_compute_host_weights(blocks), ["host", "slot"])
    notices = slot_map.select("host", "panel").join(_find_host_notices(aligned), "host")
    verdicts = store(
        weights.unionByName(notices, allowMissingColumns=True), "panel-verdicts"
    )

    trees = aligned.select("host", "panel", "page_id", "url", "place", "trees")
    schema = pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    panels = trees.groupBy("host", "panel").cogroup(verdicts.groupBy("host", "panel"))
    return panels.applyInArrow(_extract_panel_texts, schema).withColumn(
        "n_chars", length("text").cast("long")
    )
