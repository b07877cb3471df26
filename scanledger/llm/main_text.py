"""The main text of web pages, by a graphical model over the tree of each page.

Every node of a page's tree is main text, something else, or (for elements) a mix of both.  What a
node looks like makes some of these states likelier, and so do the states of its parent and children.
Messages that pass from the leaves to the root and back give the exact probability of every state
given the whole page.  A short paragraph is thus kept for the article around it, and a long comment
left out for the section it is in.  The weights are learnt from labelled pages, by raising the
probability of their labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanledger.llm.common import bound_text_batches, read
from scanledger.llm.labelled_pages import labelled_pages
from scanledger.llm.page_tree import Node, parse

MAIN, OTHER, MIXED = range(3)
#: Sizes in characters, and shares in percent, at which a node starts to look different.
SIZES = (0, 25, 80, 250, 1000)
SHARES = (0, 5, 30, 60, 90)
STEPS, RATE, PENALTY = 120, 0.2, 1e-4


class Model(NamedTuple):
    """Weights of what a node looks like for each state, and of a parent's state (row) for its child's, by kind of child."""

    looks: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray


class Forest(NamedTuple):
    """Trees one after the other: parents, nodes by depth, which nodes are text, and what each node looks like."""

    parent: np.ndarray
    levels: list[np.ndarray]
    is_text: np.ndarray
    node: np.ndarray
    look: np.ndarray


def _step(value: float, steps: tuple[int, ...]) -> int:
    return sum(value > step for step in steps)


def looks(nodes: list[Node]) -> list[list[str]]:
    """What each node of a page looks like: its element and names, and how much text and links it holds."""
    size, linked = [len(x.text or "") for x in nodes], [x.linked for x in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        size[nodes[i].parent] += size[i]
        linked[nodes[i].parent] += linked[i]
    out = []
    for node, n, links in zip(nodes, size, linked):
        kind = "text" if node.text is not None else "element"
        own = ["any", kind, f"{kind} size {_step(n, SIZES)}", f"{kind} links {_step(100 * links / max(n, 1), SHARES)}"]
        if node.text is not None:
            own += [f"ends {node.text[-1] in '.!?…。:;”»'}", f"in {nodes[node.parent].tag}"]
            own += [f"says {word}" for word in ("©", "cookie") if word in node.text[:200].lower()]
        else:
            own += [f"share {_step(100 * n / max(size[0], 1), SHARES)}", f"is {node.tag}"]
            own += sorted({f"named {name[:length]}" for name in node.names for length in (5, 20)})
        out.append(own)
    return out


def forest(pages: list[list[Node]], known: dict[str, int]) -> Forest:
    """The pages' trees with the looks that are known."""
    parent, depth, node, look, is_text = [], [], [], [], []
    for nodes in pages:
        first = len(parent)
        for i, (x, own) in enumerate(zip(nodes, looks(nodes))):
            parent.append(first + x.parent if i else -1)
            depth.append(depth[parent[-1]] + 1 if i else 0)
            is_text.append(x.text is not None)
            found = [known[name] for name in own if name in known]
            look += found
            node += [first + i] * len(found)
    depths = np.array(depth, np.int64)
    order = np.argsort(depths, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depths))[:-1]) if depth else []
    return Forest(np.array(parent, np.int64), levels, np.array(is_text, np.int64), np.array(node, np.int64), np.array(look, np.int64))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def beliefs(trees: Forest, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each node's states, and of each pair of states of a parent (row) and the node."""
    upward = np.stack([np.bincount(trees.node, w[trees.look], trees.parent.size) for w in model.weights.T], axis=1)
    pairs = model.pairs[trees.is_text]
    message = np.zeros_like(upward)
    for level in reversed(trees.levels[1:]):
        message[level] = _log_sum(pairs[level] + upward[level, None, :], 2)
        np.add.at(upward, trees.parent[level], message[level])
    belief, both = upward.copy(), np.zeros((trees.parent.size, 3, 3))
    for level in trees.levels[1:]:
        without = belief[trees.parent[level]] - message[level]
        joint = without[:, :, None] + pairs[level] + upward[level, None, :]
        belief[level] = _log_sum(joint, 1)
        both[level] = np.exp(joint - _log_sum(joint.reshape(-1, 9), 1)[:, None, None])
    return np.exp(belief - _log_sum(belief, 1)[:, None]), both


def labels(nodes: list[Node]) -> list[int]:
    """The states that a labelled page gives its nodes; marks hold for all below them."""
    marks = []
    for node in nodes:
        marks.append(node.mark or (marks[node.parent] if node.parent >= 0 else None))
    states = [MAIN if mark == "yes" else OTHER for mark in marks]
    for i in range(len(nodes) - 1, 0, -1):
        if states[i] != OTHER and marks[nodes[i].parent] is None:
            states[nodes[i].parent] = MIXED
    return states


def learn(pages: list[str]) -> Model:
    """Learn from pages whose main text is marked by ``data-main`` (see :mod:`labelled_pages`)."""
    trees = [parse(page) for page in pages]
    seen = sorted({name for nodes in trees for own in looks(nodes) for name in own})
    model = Model({name: i for i, name in enumerate(seen)}, np.zeros((len(seen), 3)), np.zeros((2, 3, 3)))
    given, state = forest(trees, model.looks), np.array([s for nodes in trees for s in labels(nodes)])
    truth, child = np.eye(3)[state], given.parent >= 0
    pair_truth = np.zeros((state.size, 3, 3))
    pair_truth[child, state[given.parent[child]], state[child]] = 1
    values, means, squares = [model.weights, model.pairs], [0.0, 0.0], [0.0, 0.0]
    for step in range(1, STEPS + 1):
        belief, both = beliefs(given, model)
        missed, missed_pairs = truth - belief, pair_truth - both
        slopes = [np.stack([np.bincount(given.look, m[given.node], len(seen)) for m in missed.T], axis=1),
                  np.stack([missed_pairs[given.is_text == kind].sum(axis=0) for kind in (0, 1)])]
        for i, slope in enumerate(slopes):  # Adam
            slope = slope / len(pages) - PENALTY * values[i]
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            values[i] += RATE * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Model) -> list[str]:
    """The main text of each page: its blocks in order, an empty line between them."""
    trees = [parse(page) for page in pages]
    chosen = beliefs(forest(trees, model.looks), model)[0][:, MAIN] > 0.5
    out, at = [], 0
    for nodes in trees:
        out.append("\n\n".join(x.text for x, is_main in zip(nodes, chosen[at : at + len(nodes)]) if is_main and x.text))
        at += len(nodes)
    return out


def extract(pages: DataFrame, model: Model, column: str = "html") -> DataFrame:
    """Replace ``column`` of ``pages`` by ``text``, the main text of the whole page.

    Null counts as an empty page, which has an empty text.  Repeated rows are kept; an empty table
    gives no rows.
    """
    bound_text_batches(pages.sparkSession)
    kept = pages.drop("text", column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = main_texts([html or "" for html in batch.column(0).to_pylist()], model)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*batch.schema.names[1:], "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return pages.select(F.col(column), *kept.columns).mapInArrow(run, f"{schema}{', ' * bool(schema)}text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a model learnt from the library's labelled pages."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, learn(labelled_pages())).withColumn("n_chars", F.length("text").cast("long"))
