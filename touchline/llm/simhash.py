"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.texts import as_bytes, id_and_text, map_texts

BITS = 64
ALL_BITS = (1 << BITS) - 1
#: Distinct fingerprints that a shard should hold on average.
SHARD_SIZE = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the hashes of
    its word shingles, repeats included; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row; NULL counts as a text without words."""

    def compute(part: pa.RecordBatch) -> list:
        return [part.column("doc_id"), pa.array([fingerprint(t, shingle) for t in as_bytes(part.column("text"))], pa.int64())]

    return map_texts(id_and_text(docs, id_col, text_col), lambda: compute, "doc_id bigint, fingerprint bigint")


class BKTree:
    """Fingerprints under a root, children keyed by their distance to the parent."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int, payload: int, radius: int) -> list[int]:
        """Insert a value and return the payloads of those within the radius.  By
        the triangle inequality only edges from distance - radius to distance +
        radius can lead to one."""
        node = [value, payload, {}]
        if self.root is None:
            self.root = node
            return []
        found, waiting = [], [self.root]
        while waiting:
            other, its, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(its)
            if children:
                waiting += [child for edge, child in children.items() if -radius <= edge - distance <= radius]
        at = self.root
        while (below := at[2].get(edge := (value ^ at[0]).bit_count())) is not None:
            at = below
        at[2][edge] = node
        return found


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree on at least one.

    The bits are cut into blocks; `radius` differing bits leave all but `radius`
    blocks alone.  More blocks give longer masks, chosen so that shards stay small
    however many fingerprints there are."""
    for blocks in range(radius + 1, 2 * radius + 3):
        cuts = np.linspace(0, BITS, blocks + 1).astype(int)
        parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
        if count <= SHARD_SIZE << (BITS * (blocks - radius) // blocks):
            break
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def linked_in_shards(nodes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between (node, fingerprint) rows that join up all fingerprints
    within the radius.  Each shard holds the fingerprints that agree on a mask; its
    rows arrive in order and only one shard's tree is in memory."""
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(nodes.count(), radius)]
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)))).alias("k")
    sharded = nodes.select("node", "fingerprint", keys).select("k.mask", "k.shared", "node", "fingerprint")
    sharded = sharded.repartition("mask", "shared").sortWithinPartitions("mask", "shared", "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree, roots = None, BKTree(), {}

        def root(x: int) -> int:
            while roots[x] != x:
                roots[x] = x = roots[roots[x]]
            return x

        for batch in batches:
            links = []
            for mask, shared, node, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (mask, shared) != current:
                    current, tree, roots = (mask, shared), BKTree(), {}
                roots[node] = node
                for other in tree.add(value & ALL_BITS, node, radius):
                    if (old := root(other)) != (new := root(node)):
                        roots[max(old, new)] = min(old, new)
                        links.append((node, other))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return sharded.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: documents whose
    fingerprints differ in `radius` bits or fewer are linked, and a component is
    named by the smallest doc_id reachable over links.

    Texts without words share the zero fingerprint and are linked like any other.
    Equal fingerprints form one node, so copies are never paired with each other.
    Rows with a NULL doc_id keep their fingerprint and take the component of their
    fingerprint, if another row has it; repeated rows are returned each.
    """
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    nodes = marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    grouped = components(linked_in_shards(nodes, radius))
    labels = nodes.join(grouped, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(labels, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
