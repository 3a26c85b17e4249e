"""Merkle trees over paragraphs and sections, for testing document equality and locating edits.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or at a boundary
determined by a paragraph's digest, and sections are grouped recursively into a single root. This
content-defined chunking means an insertion changes only its ancestor nodes.

Trees are serialised in pre-order: each node's header is followed by the headers of its descendants.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from switchtally.llm.columns import sanitize_text

_DIGEST_BYTES = 16
# Header fields: digest, height, text length in code points, and size of all descendants in bytes.
_HEADER = f"<{_DIGEST_BYTES}sBII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PARAGRAPH = re.compile(r"(?!\Z)([^\n]*)(\n*)")
_USUAL_CHILDREN, _MOST_CHILDREN = 8, 64

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_COMPARISON = pa.struct(
    [("likeness", pa.float64()), ("removed", _SPANS), ("added", _SPANS)]
)


def _build_leaf(content: str, line_breaks: str) -> bytes:
    digest = blake2b(
        content.encode(), digest_size=_DIGEST_BYTES, person=b"paragraph"
    ).digest()
    return struct.pack(_HEADER, digest, 0, len(content) + len(line_breaks), 0)


def _build_branch(children: list[bytes], height: int) -> bytes:
    """Build an internal node. Child headers include their lengths, so the digest also covers line breaks."""
    headers = b"".join(child[:_HEADER_BYTES] for child in children)
    descendants = b"".join(children)
    digest = blake2b(headers, digest_size=_DIGEST_BYTES, person=b"section").digest()
    n_chars = sum(header[2] for header in struct.iter_unpack(_HEADER, headers))
    return struct.pack(_HEADER, digest, height, n_chars, len(descendants)) + descendants


def _build_parent_level(
    nodes: list[bytes], boundaries: set[int], height: int
) -> Iterator[bytes]:
    """Yield the parents of ``nodes``, splitting after each index in ``boundaries`` and at content-defined boundaries."""
    children = []
    for index, node in enumerate(nodes):
        children.append(node)
        is_content_boundary = len(children) > 1 and node[0] % _USUAL_CHILDREN == 0
        if (
            is_content_boundary
            or index in boundaries
            or index == len(nodes) - 1
            or len(children) == _MOST_CHILDREN
        ):
            yield _build_branch(children, height)
            children = []


def build_tree(text: str) -> bytes:
    paragraphs = _PARAGRAPH.findall(text)
    section_ends = {
        index
        for index, (_, line_breaks) in enumerate(paragraphs)
        if len(line_breaks) > 1
    }
    nodes = list(
        _build_parent_level(
            [_build_leaf(*paragraph) for paragraph in paragraphs], section_ends, 1
        )
    )
    height = 1
    while len(nodes) > 1:
        height += 1
        nodes = list(_build_parent_level(nodes, set(), height))
    return nodes[0] if nodes else _build_branch([], 1)


class _Node(NamedTuple):
    digest: bytes
    height: int
    chars: int
    bytes_below: int
    offset: int
    start: int


def _read(tree: bytes, offset: int, end: int, start: int) -> Iterator[_Node]:
    """Yield the sibling nodes stored between two byte offsets. The first begins at code point ``start``."""
    while offset < end:
        node = _Node(
            *struct.unpack_from(_HEADER, tree, offset), offset + _HEADER_BYTES, start
        )
        yield node
        offset = node.offset + node.bytes_below
        start = start + node.chars


def _expand_unmatched_nodes(
    tree: bytes, nodes: list[_Node], other_nodes: list[_Node], height: int
) -> list[_Node]:
    """Return the nodes with no match in ``other_nodes``, replacing branches at ``height`` with their children."""
    digest_counts = Counter(other.digest for other in other_nodes)
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        elif node.height == height > 0:
            unmatched += _read(
                tree, node.offset, node.offset + node.bytes_below, node.start
            )
        else:
            unmatched.append(node)
    return unmatched


def _spans(leaves: list[_Node]) -> list[tuple[int, int]]:
    spans = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start
        spans.append((start, leaf.start + leaf.chars))
    return spans


def diff_trees(old: bytes, new: bytes) -> tuple[float, list, list]:
    """Diff two trees top-down, expanding only unmatched branches. See ``compare_trees``."""
    removed, added = (list(_read(tree, 0, len(tree), 0)) for tree in (old, new))
    total_chars = removed[0].chars + added[0].chars
    for height in range(max(removed[0].height, added[0].height), -1, -1):
        removed, added = _expand_unmatched_nodes(
            old, removed, added, height
        ), _expand_unmatched_nodes(new, added, removed, height)
    changed_chars = sum(leaf.chars for leaf in removed + added)
    return 1 - changed_chars / max(total_chars, 1), _spans(removed), _spans(added)


def merkle_tree(text: str = "text") -> Column:
    """Build a serialised Merkle tree from a text column, treating null as an empty string."""

    @F.arrow_udf("binary")
    def build(texts: pa.Array) -> pa.Array:
        return pa.array((build_tree(scalar.as_py()) for scalar in texts), pa.binary())

    return build(sanitize_text(text))


def root_hash(tree: Column | str) -> Column:
    """Return a tree's root digest as a hex fingerprint. Fingerprints match exactly when the texts are equal."""
    return F.lower(F.hex(F.substring(tree, 1, _DIGEST_BYTES)))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two texts using only their Merkle trees. Return null if either tree is null.

    ``removed`` and ``added`` are the zero-based code point spans of paragraphs found only in the old or
    new text, respectively. ``likeness`` is the fraction of both texts outside those spans, or 1 if both
    are empty. A moved paragraph changes the root hash but does not appear in any span.
    """

    @F.arrow_udf(from_arrow_type(_COMPARISON))
    def compute_diffs(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [None if None in pair else diff_trees(*pair) for pair in pairs], _COMPARISON
        )

    return compute_diffs(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``tree`` for each row, without a shuffle."""
    trees = docs.select("doc_id", merkle_tree().alias("tree"))
    return trees.select("doc_id", root_hash("tree").alias("fingerprint"), "tree")
