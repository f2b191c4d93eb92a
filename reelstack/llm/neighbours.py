"""Near-duplicate embeddings by search in a pruned neighbour graph.

Vectors are dealt to overlapping shards around cluster centres, in levels, so that no step needs
more than a bounded sample.  Groups of near copies are kept whole and compared exactly.  Every
other shard builds a flat graph: a vector links to near ones, but not to those that a closer neighbour already leads to
(robust pruning), which keeps lists short and paths few.  The lists that a vector gets in its
shards are united.  Then every vector is searched for: greedily from the shard's medoids, and on
through everything within range.  Links are verified in double precision, and recall is audited
against an exact comparison of some vectors with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstack.llm.components import components
from reelstack.llm.staging import staged

#: Cosine from which two vectors are linked.
SIMILAR = 0.98
#: Vectors of a label to each cluster centre, and nearest centres that a vector is dealt to.
SHARD = 500
OVERLAP = 2
#: Most centres that a cluster is split by at once, sampled vectors to each, and levels of splits.
FANOUT = 128
SAMPLE = 50
LEVELS = 6
#: Linked vectors in a sample that make a group of near copies, which gets a shard of its own.
DENSE = 25
#: Vectors dealt in one task.
DEALT = 16384
#: Longest neighbour list, candidates pruned to it, and factor by which a detour may be longer.
DEGREE = 24
CANDIDATES = 64
DETOUR = 1.2
#: Medoids of a shard from which searches start.
MEDOIDS = 32
#: Steps of a greedy search before it only goes on within range.
STEPS = 24
#: Vectors compared with all others to audit recall, and the recall asked for.
AUDITED = 500
RECALL = 0.95
#: Vectors up to which a shard is searched in one task; larger ones are compared in blocks.
WHOLE = 4096
BLOCK = 8192
#: Pairs looked at at a time.
PAIRS = 1_000_000


def _unit(raw: np.ndarray) -> np.ndarray:
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _stack(column: pd.Series) -> np.ndarray:
    return _unit(np.stack([np.frombuffer(v, dtype="<f8") for v in column]))


class Graph:
    """A flat graph over unit vectors; `lists` holds neighbours, padded with -1.

    A finished graph is searched along `links`, the neighbours of all vectors one after the
    other, with the number of each: those that a vector lists and those that list it.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, counts: np.ndarray | None = None) -> None:
        self.vectors = vectors.astype(np.float32)
        self.medoids = self._medoids()
        self.lists = np.full((len(vectors), DEGREE), -1)
        self.links, self.counts = links, counts

    def neighbours(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours of all `nodes`, with the place of the node that each belongs to."""
        if self.links is None:
            at, column = np.nonzero(self.lists[nodes] >= 0)
            return at, self.lists[nodes[at], column]
        counts = self.counts[nodes]
        begins = (np.cumsum(self.counts) - self.counts)[nodes] - (np.cumsum(counts) - counts)
        return np.repeat(np.arange(len(nodes)), counts), self.links[np.arange(counts.sum()) + np.repeat(begins, counts)]

    def _medoids(self) -> np.ndarray:
        """The most central vector of all, and of those nearest to each of some pivots."""
        pivots = self.vectors[::max(1, len(self.vectors) // MEDOIDS)]
        nearest = (self.vectors @ pivots.T).argmax(axis=1)
        groups = [np.arange(len(self.vectors)), *(np.flatnonzero(nearest == i) for i in range(len(pivots)))]
        return np.unique([g[(self.vectors[g] @ self.vectors[g].mean(axis=0)).argmax()] for g in groups if len(g)])

    def search(self, queries: np.ndarray, steps: int, within: float = 2.0, own: np.ndarray | None = None) -> np.ndarray:
        """Similarity of every query to all vectors seen on its way, -2 to the others.

        Searches start from the medoids, and those for vectors of the graph from their `own`
        place too: a group of near copies may have few links from outside.  Each step opens a query's most similar vector that is not yet open.  After `steps`
        steps only vectors of a similarity of at least `within` are opened.
        """
        seen = np.full((len(queries), len(self.vectors)), -2, dtype=np.float32)
        closed = np.zeros(seen.shape, dtype=bool)
        seen[:, self.medoids] = queries @ self.vectors[self.medoids].T
        if own is not None:
            seen[np.arange(len(queries)), own] = 1
        active, step = np.arange(len(queries)), 0
        while len(active):
            best = np.where(closed[active], -2, seen[active]).argmax(axis=1)
            score = np.where(closed[active, best], -2, seen[active, best])
            go = score > -2 if step < steps else score >= within
            active, best, step = active[go], best[go], step + 1
            closed[active, best] = True
            at, node = self.neighbours(best)
            row = active[at]
            new = seen[row, node] == -2
            row, node = row[new], node[new]
            for i in range(0, len(row), PAIRS // 8):
                r, n = row[i:i + PAIRS // 8], node[i:i + PAIRS // 8]
                seen[r, n] = np.einsum("ij,ij->i", queries[r], self.vectors[n])
        return seen

    def prune(self, nodes: np.ndarray, candidates: np.ndarray) -> None:
        """Give each node its nearest candidates that no chosen one is much nearer to."""
        own = self.vectors[nodes]
        near = np.where(candidates >= 0, np.einsum("id,icd->ic", own, self.vectors[candidates]), -2)
        near[candidates == nodes[:, None]] = -2
        lists = np.full((len(nodes), DEGREE), -1)
        for i in range(DEGREE):
            best = near.argmax(axis=1)
            score = near[np.arange(len(nodes)), best]
            chosen = candidates[np.arange(len(nodes)), best]
            lists[:, i] = np.where(score > -2, chosen, -1)
            between = np.einsum("id,icd->ic", self.vectors[chosen], self.vectors[candidates])
            near[(DETOUR * (1 - between) <= 1 - near) | (candidates == chosen[:, None])] = -2
        self.lists[nodes] = lists

    def build(self) -> Graph:
        """Insert the vectors in batches, each as large as what the graph already holds."""
        order = np.random.default_rng(len(self.vectors)).permutation(len(self.vectors))
        order = np.concatenate([self.medoids, order[~np.isin(order, self.medoids)]])
        done = len(self.medoids)
        self.prune(self.medoids, np.tile(self.medoids, (done, 1)))
        while done < len(order):
            batch = order[done:done + min(done, 512)]
            seen = self.search(self.vectors[batch], STEPS)
            inside = self.vectors[batch] @ self.vectors[batch].T  # of one batch, none is in the graph yet
            seen[:, batch] = inside
            width = min(CANDIDATES, seen.shape[1])
            nearest = np.argpartition(-seen, width - 1, axis=1)[:, :width]
            self.prune(batch, np.where(np.take_along_axis(seen, nearest, 1) > -2, nearest, -1))
            self._link_back(batch)
            done += len(batch)
        return self

    def _link_back(self, batch: np.ndarray) -> None:
        source, column = np.nonzero(self.lists[batch] >= 0)
        target, source = self.lists[batch[source], column], batch[source]
        score = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        order = np.lexsort((-score, target))
        target, source = target[order], source[order]
        nodes, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
        fresh = np.full((len(nodes), CANDIDATES - DEGREE), -1)
        fits = place < fresh.shape[1]
        fresh[np.searchsorted(nodes, target[fits]), place[fits]] = source[fits]
        self.prune(nodes, np.concatenate([self.lists[nodes], fresh], axis=1))


def _centres(sample: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in the midst of groups of near copies, and cluster centres of the rest of a sample."""
    near = np.concatenate([sample[i:i + 256] @ sample.T >= similar for i in range(0, len(sample), 256)])
    left, links, leaders = np.ones(len(sample), dtype=bool), near.sum(axis=1), []
    while links.max() >= DENSE:
        leaders.append(links.argmax())
        gone = near[leaders[-1]] & left
        left &= ~gone
        links = np.where(left, links - near[:, gone].sum(axis=1), 0)
    leaders, sample = sample[leaders], sample[left] if left.any() else sample[:1]
    centres = sample[:max(1, round(len(sample) / SAMPLE))]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.stack([sample[nearest == i].sum(axis=0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return leaders, centres


PLACE = "label string, shard long, node long, score double"
FOUND = "node long, links long, root long"


def _split(inside: DataFrame, similar: float, overlap: int, level: int) -> DataFrame:
    """Deal the vectors of large clusters, each with its cluster's size, to smaller ones: rows of PLACE.

    A vector goes to the `overlap` nearest centres.  Groups of near copies have negative numbers.
    They take everything within twice the angle of a link, so all links of a vector within one
    such angle of the middle are in the group, and that vector needs no other place.
    """
    def fit(cluster: pd.DataFrame) -> pd.DataFrame:
        leaders, centres = _centres(_stack(cluster["vector"]), similar)
        return pd.DataFrame({"label": cluster["label"].iloc[0], "shard": cluster["shard"].iloc[0],
                             "size": cluster["size"].iloc[0], "leaders": [leaders.tobytes()], "centres": [centres.tobytes()]})

    def deal(rows: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(fitted):  # too few vectors for a sample stay where they are
            return rows[["label", "shard", "node", "score"]]
        vectors, first = _stack(rows["vector"]), int(rows["shard"].iloc[0]) * 4 * FANOUT + 1
        leaders, centres = (np.frombuffer(fitted[c].iloc[0]).reshape(-1, vectors.shape[1]) for c in ("leaders", "centres"))
        to_group, to_centre = vectors @ leaders.T, vectors @ centres.T
        at, group = np.nonzero(to_group >= 2 * similar ** 2 - 1 - 1e-9)
        others = np.flatnonzero(~(to_group >= similar + 1e-9).any(axis=1))
        near = np.argsort(-to_centre[others], axis=1, kind="stable")[:, :overlap]
        others = np.repeat(others, near.shape[1])
        return pd.DataFrame({
            "label": rows["label"].iloc[0], "shard": np.concatenate([-first - group, first + near.ravel()]),
            "node": rows["node"].to_numpy()[np.concatenate([at, others])],
            "score": np.concatenate([to_group[at, group], to_centre[others, near.ravel()]])})

    parts = F.ceil(F.col("size") / DEALT)
    share = F.least(F.ceil(F.col("size") / SHARD), F.lit(FANOUT)) * SAMPLE / F.col("size")
    drawn = F.pmod(F.xxhash64("node", F.lit(10 + level)), F.lit(1 << 40)) < share * (1 << 40)
    fitted = inside.where(drawn).groupBy("label", "shard").applyInPandas(
        fit, "label string, shard long, size long, leaders binary, centres binary")
    fitted = fitted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    rows = inside.withColumn("part", F.pmod(F.xxhash64("node", F.lit(3)), parts))
    keys = ["label", "shard", "part"]
    return rows.groupBy(*keys).cogroup(fitted.groupBy(*keys)).applyInPandas(deal, PLACE)


def _deal(vectors: DataFrame, overlap: int, similar: float) -> DataFrame:
    """A row for each shard of a vector: its groups of near copies, and up to `overlap` clusters.

    Clusters are split until they are small.  One that stays large is compared in blocks later.
    """
    places = vectors.select("label", F.lit(0).cast("long").alias("shard"), "node", F.lit(1.0).alias("score"))
    for level in range(LEVELS):
        # Later clusters hold `overlap` times SHARD on average; only those far above are split again.
        most = 3 * overlap * SHARD if level else SHARD
        large = staged(places.where("shard >= 0").groupBy("label", "shard").agg(F.count("*").alias("size"))
                       .where(F.col("size") > most), "large")
        if large.isEmpty():
            break
        inside = places.join(large, ["label", "shard"]).join(vectors.select("node", "vector"), "node")
        dealt = places.join(large, ["label", "shard"], "left_anti").select("label", "shard", "node", "score").union(
            _split(inside, similar, overlap, level))
        order = Window.partitionBy("node", F.col("shard") < 0).orderBy(F.desc("score"), "shard")
        places = staged(dealt.withColumn("rank", F.row_number().over(order))
                        .where((F.col("shard") < 0) | (F.col("rank") <= overlap)).drop("rank"), "places")
    shards = places.groupBy("node").agg(F.sort_array(F.collect_set("shard")).alias("shards"))
    return vectors.join(shards, "node").withColumn("shard", F.explode("shards")).select(
        "label", "shard", "node", "copies", "shards", "vector")


def _graph_lists(members: DataFrame) -> DataFrame:
    """(node, links): all neighbours that a vector lists, or is listed by, in its shards.

    In a dense group most vectors list only its centre, which can list few of them itself.
    """
    def build(shard: pd.DataFrame) -> pd.DataFrame:
        nodes = shard["node"].to_numpy()
        graph = Graph(_stack(shard["vector"])).build()
        a, b = graph.neighbours(np.arange(len(nodes)))
        links = pd.DataFrame({"node": nodes[np.concatenate([a, b])], "links": nodes[np.concatenate([b, a])]})
        return links.groupby("node")["links"].agg(list).reindex(nodes).map(
            lambda x: x if isinstance(x, list) else []).reset_index()

    lists = members.groupBy("label", "shard").applyInPandas(build, "node long, links array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of `n` nodes reaches through the links a-b."""
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        root = root[root]
    return root


def _together(here: int, rows: pd.DataFrame, columns: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Which shards before `here` hold each row and each column; two that share one have met there."""
    sides = []
    for side in (rows, columns):
        at = np.repeat(np.arange(len(side)), side["shards"].map(len))
        shard = np.concatenate(side["shards"].to_numpy())
        sides.append((len(side), at[shard < here], shard[shard < here]))
    common = np.intersect1d(sides[0][2], sides[1][2])
    held = []
    for size, at, shard in sides:
        matrix, known = np.zeros((size, len(common)), dtype=np.float32), np.isin(shard, common)
        matrix[at[known], np.searchsorted(common, shard[known])] = 1
        held.append(matrix)
    return held[0], held[1]


def _tally(near: Iterator[np.ndarray], rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
    """(node, links, root) from matrices that say, for some rows after the other, which columns are linked.

    Only counts and roots outlast a matrix, so a dense group takes no more memory than a sparse
    one.  If rows and columns are the same vectors, each link is there in both directions.
    """
    same, n = rows is columns, len(rows)
    start = 0 if same else n
    nodes = rows["node"].to_numpy() if same else np.concatenate([rows["node"], columns["node"]])
    copies, others = (side["copies"].to_numpy(dtype=float) for side in (rows, columns))
    met, met_by = _together(int(rows["shard"].iloc[0]), rows, columns)
    links, root, at = np.zeros(len(nodes)), np.arange(len(nodes)), 0
    for linked in near:
        own = np.arange(at, at + len(linked))
        if same:
            linked[own - at, own] = False
        # Most columns of a group share a root already: one link to it stands for all of them.
        lowest = np.where(linked, root[start:], len(nodes)).min(axis=1)
        some = lowest < len(nodes)
        row, column = np.nonzero(linked & (root[start:] != lowest[:, None]))
        a, b = root[np.concatenate([own[some], own[row]])], root[np.concatenate([lowest[some], start + column])]
        if (a != b).any():
            root = _local_roots(len(nodes), a[a != b], b[a != b])[root]
        if met.shape[1]:
            linked &= met[own] @ met_by.T == 0
        counted = linked.astype(float)
        links[own] += counted @ others
        if not same:
            links[n:] += copies[own] @ counted
        at += len(linked)
    return pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})


def _search(members: DataFrame, similar: float, steps: int) -> DataFrame:
    """(node, links, root) of each shard: how many rows a vector is linked to, and a vector it hangs together with.

    A pair that meets in several shards is counted in the first of them.
    """
    def find(shard: pd.DataFrame) -> pd.DataFrame:
        nodes, n, vectors = shard["node"].to_numpy(), len(shard), _stack(shard["vector"])
        place = pd.Series(np.arange(n), index=nodes)
        links = [place.reindex(x).dropna().to_numpy(dtype=np.int64) for x in shard["links"]]
        graph = Graph(vectors, np.concatenate(links), np.array([len(x) for x in links]))
        near, chunk = np.zeros((n, n), dtype=bool), max(1, PAIRS // n)
        for at in range(0, n, chunk):
            own = np.arange(at, min(at + chunk, n))
            seen = graph.search(graph.vectors[own], steps, similar - 1e-3, own)
            near[own] = seen >= similar
            close = np.abs(seen - similar) < 1e-4  # too close for single precision
            rows = np.flatnonzero(close.any(axis=1))
            near[own[rows]] = np.where(close[rows], vectors[own[rows]] @ vectors.T >= similar, near[own[rows]])
        near |= near.T
        return _tally((near[at:at + chunk] for at in range(0, n, chunk)), shard, shard)

    return members.groupBy("label", "shard").applyInPandas(find, FOUND)


def _compare(members: DataFrame, similar: float) -> DataFrame:
    """Like `_search`, but exact, for shards of any size: a task compares two blocks of a shard.

    `members` has the size of its shard on every row.
    """
    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        rows = pair[pair["block"] == pair["low"]].reset_index(drop=True)
        columns = rows
        if pair["low"].iloc[0] != pair["high"].iloc[0]:
            columns = pair[pair["block"] == pair["high"]].reset_index(drop=True)
        if not len(rows) or not len(columns):
            return pd.DataFrame({"node": [], "links": [], "root": []}, dtype=np.int64)
        a, b, chunk = _stack(rows["vector"]), _stack(columns["vector"]), max(1, PAIRS // len(columns))
        return _tally((a[at:at + chunk] @ b.T >= similar for at in range(0, len(a), chunk)), rows, columns)

    blocks = F.ceil(F.col("size") / BLOCK)
    pairs = (members.withColumn("block", F.pmod(F.xxhash64("node", F.lit(2)), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return pairs.groupBy("label", "shard", "low", "high").applyInPandas(compare, FOUND)


def _found(members: DataFrame, similar: float, steps: int) -> DataFrame:
    """(node, links, root) of all shards: groups of near copies and very large ones are compared, others searched."""
    wide = staged(members.groupBy("label", "shard").agg(F.count("*").alias("size"))
                  .where((F.col("size") > WHOLE) | (F.col("shard") < 0)), "wide")
    small = members.join(wide, ["label", "shard"], "left_anti")
    lists = staged(_graph_lists(small), "lists")
    return staged(_search(small.join(lists, "node"), similar, steps).union(
        _compare(members.join(wide, ["label", "shard"]), similar)), "found")


def audit_recall(vectors: DataFrame, found: DataFrame, similar: float = SIMILAR, audited: int = AUDITED) -> float:
    """Share of the links of up to `audited` vectors that were found, by comparing these with all."""
    asked = vectors.orderBy(F.xxhash64("node", F.lit(1))).limit(audited).toPandas()
    labels, queries = asked["label"].to_numpy(), _stack(asked["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = (queries @ _stack(batch["vector"]).T >= similar) & (labels[:, None] == batch["label"].to_numpy())
                yield pd.DataFrame({"links": [int((near * batch["copies"].to_numpy()).sum())]})

    there = vectors.mapInPandas(compare, "links long").agg(F.sum("links")).first()[0] - int(asked["copies"].sum())
    got = found.join(F.broadcast(vectors.sparkSession.createDataFrame(asked[["node"]])), "node").agg(F.sum("links")).first()[0]
    return (got or 0) / there if there > 0 else 1.0


def embedding_links(embeddings: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    similar: float = SIMILAR) -> DataFrame:
    """(id, n_links, component_id, kept) of every row: near-duplicates among vectors of equal labels.

    Rows are linked if their labels are equal and their cosine is at least `similar`.  n_links
    counts the other rows that a row is linked to, component_id is the smallest id reachable
    through links, and kept says that this is the row itself.  Without a label, or with a vector
    that is null, empty, zero or holds null or non-finite numbers, a row has no links.  Equal
    vectors are searched for once.  Where the audit finds too few links, shards overlap more and
    searches take more steps.
    """
    sound = (F.exists(vector, lambda x: x != 0)
             & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = staged(embeddings.select(
        F.col(id).alias("id"), F.when(F.col(label).isNotNull() & F.coalesce(sound, F.lit(False)), F.concat_ws(
            " ", F.size(vector), F.col(label))).alias("label"), F.col(vector).cast("array<double>").alias("values"))
        .withColumn("row", F.monotonically_increasing_id()), "embeddings")
    same = rows.where(F.col("label").isNotNull()).groupBy("label", "values").agg(
        F.min("row").alias("node"), F.min("id").alias("owner"), F.count("*").alias("copies"))
    same = staged(same, "distinct")

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return column.map(lambda v: np.asarray(v, dtype="<f8").tobytes())

    vectors = staged(same.select("label", "node", "copies", packed("values").alias("vector"),
                                 F.size("values").alias("width")), "vectors")
    found = [_links_of_width(vectors.where(F.col("width") == r[0]).drop("width"), similar)
             for r in vectors.select("width").distinct().collect()]
    if not found:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    roots = components(links.select("node", "root"), "node", "root").withColumnRenamed("root", "top")
    linked = (same.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node").join(roots, "node", "left")
              .withColumn("top", F.coalesce("top", "node")))
    lowest = linked.groupBy("top").agg(F.min("owner").alias("component_id"))
    result = staged(linked.join(lowest, "top").select(
        "label", "values", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"), "links")
    return rows.join(result, ["label", "values"], "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))


def _links_of_width(vectors: DataFrame, similar: float) -> DataFrame:
    """(node, links, root) over vectors of one width, with the recall that is asked for."""
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    overlap, steps = OVERLAP, STEPS
    while True:
        found = _found(staged(_deal(vectors, overlap, similar), "members"), similar, steps)
        if audit_recall(vectors, found, similar) >= RECALL or (overlap * SHARD >= 2 * largest and steps >= largest):
            return found
        overlap, steps = 2 * overlap, 4 * steps


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links of every embedding to others of its label, from a cosine of 0.98.

    Returns vec_id, n_links, component_id and kept.
    """
    return embedding_links(spark.read.parquet(f"{root}/embeddings.parquet"))
