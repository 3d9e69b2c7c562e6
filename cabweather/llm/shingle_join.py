"""Joining documents by the Jaccard similarity of their word shingles.

Similar documents are put into groups.  A token-group matrix holds, for every shingle,
the groups in which it occurs, so a group stands for the union of its documents'
shingles.  What a document shares with that union bounds what it can share with any
document of the group.  Only groups whose bound reaches the wanted similarity are
opened and compared document by document.

Sketches first tell which documents could be linked at all, directly or through
others; these form a cluster.  A large cluster is cut into blocks.  Each block is
joined with itself; afterwards only the documents left outside the cluster's
largest component visit the other blocks.  No link is lost that way, as links
inside a component change nothing, and thousands of near copies do not meet in pairs.
A pair at a similarity of 0.85 misses its cluster with a probability below 1e-10.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.graph import components
from cabweather.llm.near_duplicates import candidate_clusters, groups_of_links
from cabweather.llm.tables import corpus_table, stored
from cabweather.llm.wordhash import shingle_sets, text_chunks

SHINGLE = 4
SIMILARITY_PERCENT = 85
BLOCK_SHINGLES = 1_000_000    # that a block holds on average
BLOCK_DOCUMENTS = 2_000


class TokenGroupMatrix:
    """Groups of similar shingle sets, and the groups that hold each shingle."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.codes = [codes[end - n:end] for end, n in zip(self.ends.tolist(), self.sizes.tolist(), strict=True)]
        # Similar sets mostly share their smallest hash.
        least = np.array([sets[k][0] for k in members])
        order = np.argsort(least, kind="stable")
        self.members = members[order]
        new = np.append(True, np.diff(least[order]) != 0)
        self.firsts = np.append(np.flatnonzero(new), len(members))
        group = np.cumsum(new) - 1
        tokens = np.concatenate([self.codes[k] for k in self.members])
        cells = np.unique(tokens * len(self.firsts) + np.repeat(group, self.sizes[self.members]))
        self.groups = cells % len(self.firsts)
        self.rows = np.searchsorted(cells // len(self.firsts), np.arange(codes.max() + 2))

    def qualifying(self, one: int, percent: int) -> np.ndarray:
        """Members of the groups that may hold a set linked to set ``one``."""
        tokens = self.codes[one]
        begin, sizes = self.rows[tokens], self.rows[tokens + 1] - self.rows[tokens]
        ends = np.cumsum(sizes)
        cells = np.arange(ends[-1]) + np.repeat(begin - ends + sizes, sizes)
        shared = np.bincount(self.groups[cells], minlength=len(self.firsts) - 1)
        opened = np.flatnonzero(100 * shared >= percent * len(tokens)).tolist()
        return np.concatenate([self.members[self.firsts[g]:self.firsts[g + 1]] for g in opened] or [self.members[:0]])


def linked_sets(sets: list[np.ndarray], visiting: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set, equal for those that links connect, directly or through others.

    If some sets are ``visiting``, only their links to the others are sought.
    """
    members = np.flatnonzero(~visiting)
    queries = np.flatnonzero(visiting) if visiting.any() else members
    component = np.arange(len(sets))
    if not len(members):
        return component
    matrix = TokenGroupMatrix(sets, members)
    sizes = matrix.sizes
    present = np.zeros(len(matrix.rows), bool)
    for i in queries.tolist():
        others = matrix.qualifying(i, percent)
        others = others[(component[others] != component[i])
                        & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))]
        if not len(others):
            continue
        present[matrix.codes[i]] = True
        ends = np.cumsum(sizes[others])
        common = np.add.reduceat(present[np.concatenate([matrix.codes[j] for j in others.tolist()])],
                                 ends - sizes[others], dtype=np.int64)
        found = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
        component[np.isin(component, component[found])] = component[i]
        present[matrix.codes[i]] = False
    return component


def _block_links(docs: DataFrame, placed: DataFrame, percent: int, n_words: int) -> DataFrame:
    """Links found in every block of ``placed`` (cluster, block, node, visiting).

    They lead from each document to the smallest one that it is connected with there.
    """
    def join(table: pa.Table) -> pa.Table:
        sets = [s for _, data, offsets in text_chunks(table["text"]) for s in shingle_sets(data, offsets, n_words)]
        ids = table["doc_id"].to_numpy()
        component = linked_sets(sets, table["visiting"].to_numpy(), percent)
        least = np.full(len(ids), ids.max())
        np.minimum.at(least, component, ids)
        low = least[component]
        return pa.table({"a": ids[ids > low], "b": low[ids > low]})

    texts = docs.join(placed, F.col("doc_id") == F.col("node")).drop("node")
    return stored(texts.groupBy("cluster", "block").applyInArrow(join, "a long, b long"), "block-links")


def joined_documents(docs: DataFrame, percent: int = SIMILARITY_PERCENT, n_words: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for (doc_id, text) rows.

    Documents whose distinct shingles share ``percent`` of their union are linked;
    ``component_id`` is the smallest id reachable over links.  A text with fewer than
    ``n_words`` words is one shingle.  Null, empty and blank texts have none and are
    linked with nothing.  Equal texts are linked.  Rows that repeat an id share its
    component; a table without rows gives none.
    """
    docs = docs.select("doc_id", "text")
    sketches, classes, clusters = candidate_clusters(docs, n_words)
    members = clusters.select(F.col("component").alias("cluster"), "node").join(
        classes.select(F.col("first.doc_id").alias("node"), "first.n_shingles"), "node")
    sizes = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("n_blocks"))
    placed = stored(members.join(sizes, "cluster").select(
        "cluster", "node", "n_blocks", F.pmod(F.xxhash64("node"), "n_blocks").cast("int").alias("block")), "blocks")

    # The first document of a cluster joins every block, so that its near copies become one component.
    blocks = F.when(F.col("node") == F.col("cluster"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        F.array("block"))
    at_home = placed.select("cluster", F.explode(blocks).alias("block"), "node", F.lit(False).alias("visiting"))
    links = _block_links(docs, at_home, percent, n_words)

    large = placed.where("n_blocks > 1").join(components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    largest = large.groupBy("cluster", "component").count().groupBy("cluster").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = large.join(largest, "cluster").where("component != largest")
    visits = outside.select("cluster", "node", F.col("block").alias("home"), F.explode(
        F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")).where("block != home")
    visited = visits.select("cluster", "block").distinct()
    hosts = placed.join(visited, ["cluster", "block"]).select("cluster", "block", "node", F.lit(False).alias("visiting"))
    guests = visits.select("cluster", "block", "node", F.lit(True).alias("visiting"))
    across = _block_links(docs, stored(hosts.union(guests), "visits"), percent, n_words)
    return groups_of_links(sketches, classes, links.union(across))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` that share at least 85 % of their four-word shingles."""
    return joined_documents(corpus_table(spark, tables_dir, "documents"))
