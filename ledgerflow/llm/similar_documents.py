"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles overlap by at least a given share of their
union. Documents with equal sets are collapsed into one class first. Shingles are ordered by
rarity; two similar sets must then share one of their first few shingles (the prefix), so only
those are joined. Most documents have enough shingles of their own to fill their prefix and drop
out at once. Classes with identical prefixes and size form one group; groups that share a prefix
shingle form a family; families are expanded and their members compared exactly, by whole sets.

Null and empty texts have empty sets and link with nothing. Ids are integers; repeated rows link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage
from ..operators.components import connected_components
from .shingles import mix, shingle_sets

LOW = np.uint64(1 << 63)  # shingles below are counted; they suffice to fill nearly every prefix
PART_SHINGLES = 400_000
FILTER_WORDS = 1 << 20  # rows of 64 bits each: the most that ``possible_rows`` broadcasts, 16 MB


def prefix_length(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its first shingles a set must show: all but the least overlap, plus one."""
    return size - (size * percent + 99) // 100 + 1


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """A 128-bit key of a set, as two signed numbers."""
    return int(shingles.sum(dtype=np.uint64).astype(np.int64)), int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))


def packed(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """Arrays dealt by ``bucket``: one row for each bucket, each array's part as bytes."""
    order = np.argsort(bucket, kind="stable")
    present, first = np.unique(bucket[order], return_index=True)
    parts = {name: [p.tobytes() for p in np.split(values[order], first[1:])] if len(present) else [] for name, values in columns.items()}
    return pd.DataFrame({"bucket": present.astype(np.int64), **parts})


def unpacked(rows: pd.Series, dtype: type) -> np.ndarray:
    """The arrays of several packed rows, joined."""
    return np.frombuffer(b"".join(rows), dtype=dtype)


def describe_sets(rows: DataFrame) -> DataFrame:
    """``id, n, low, key, key2``: set size, shingles below ``LOW`` and the set's key for each document."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(list(batch["text"]))
            found = [(len(s), int(np.searchsorted(s, LOW)), *set_key(s)) for s in sets]
            yield pd.DataFrame(found, columns=["n", "low", "key", "key2"]).assign(id=batch["id"].to_numpy())

    return rows.mapInPandas(describe, "n long, low long, key long, key2 long, id long")


def shared_prefixes(rows: DataFrame, classes: DataFrame, percent: int, buckets: int) -> DataFrame:
    """Prefix shingles that more than one class has: ``token, key, grouped``.

    ``grouped`` is the same for classes of one size whose whole prefixes are identical."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {set_key(s)[0]: s for s in shingle_sets(list(batch["text"])) if len(s)}
            # All low shingles; a few more where those don't fill the prefix.
            shown = [s[: max(int(np.searchsorted(s, LOW)), prefix_length(len(s), percent))] for s in sets.values()]
            if shown:
                tokens = np.concatenate(shown)
                owners = np.repeat(np.array(list(sets), dtype=np.int64), [len(s) for s in shown])
                # Owners come as runs, so their part of the shuffle compresses well.
                yield packed((tokens >> np.uint64(8)) % np.uint64(buckets), tokens=tokens, owners=owners)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        tokens, owners = unpacked(group["tokens"], np.uint64), unpacked(group["owners"], np.int64)
        order = np.lexsort((owners, tokens))
        tokens, owners = tokens[order], owners[order]
        fresh = np.concatenate([[True], (tokens[1:] != tokens[:-1]) | (owners[1:] != owners[:-1])])
        tokens, owners = tokens[fresh], owners[fresh]
        _, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
        times = times[place]
        keep = (times > 1) | (tokens >= LOW)
        return packed(owners[keep] % buckets, tokens=tokens[keep], owners=owners[keep], times=times[keep].astype(np.int32))

    def choose(classes: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        tokens, owners, times = (unpacked(group[c], t) for c, t in (("tokens", np.uint64), ("owners", np.int64), ("times", np.int32)))
        known = classes.drop_duplicates("key").sort_values("key")
        at = np.searchsorted(known["key"].to_numpy(), owners)
        high = tokens >= LOW
        order = np.lexsort((tokens, np.where(high, 0, times), high, at))
        tokens, at, high = tokens[order], at[order], high[order]
        shared = np.bincount(at[~high], minlength=len(known))
        own = known["low"].to_numpy() - shared  # shingles that no other class has come first
        wanted = prefix_length(known["n"].to_numpy(), percent) - own
        first = np.searchsorted(at, np.arange(len(known)))
        keep = np.arange(len(at)) - first[at] < wanted[at]
        tokens, at = tokens[keep], at[keep]
        total = np.zeros(len(known), dtype=np.uint64)
        np.add.at(total, at, mix(tokens + np.uint64(7)))
        keys = known["key"].to_numpy()
        grouped = np.where(own == 0, mix(total + known["n"].to_numpy().astype(np.uint64)).astype(np.int64), keys)
        return pd.DataFrame({"token": tokens.astype(np.int64), "key": keys[at], "grouped": grouped[at]})

    dealt = rows.mapInPandas(deal, "bucket long, tokens binary, owners binary")
    counted = dealt.groupBy("bucket").applyInPandas(count, "bucket long, tokens binary, owners binary, times binary")
    sized = classes.select("key", "n", "low", F.pmod("key", F.lit(buckets)).alias("bucket"))
    return sized.groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInPandas(choose, "token long, key long, grouped long")


def new_links(ids: np.ndarray, sets: list[np.ndarray], component: np.ndarray, asking: np.ndarray, staying: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join different components: each asking document against the staying ones.

    Documents that are already connected aren't compared again, so a large group of near copies
    takes little more than one comparison for each member."""
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    tokens = np.split(dense, np.cumsum(sizes)[:-1])
    marked, component, links = np.zeros(len(dense) + 1, dtype=bool), component.copy(), []
    done = np.zeros(len(ids), dtype=bool)
    for x in np.flatnonzero(asking):
        done[x] = True
        fits = (100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])) & (component != component[x]) & staying & ~done
        others = np.flatnonzero(fits)
        if not len(others):
            continue
        marked[tokens[x]] = True
        offsets = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([tokens[y] for y in others])].astype(np.int64), offsets)
        marked[tokens[x]] = False
        for y in others[100 * common >= percent * (sizes[x] + sizes[others] - common)]:
            if component[y] != component[x]:
                links.append((int(ids[x]), int(ids[y])))
                component[component == component[y]] = component[x]
    return links


def compare_parts(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within each ``(family, part, block)`` of ``id, text, component, asking, staying``."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["asking", "id"], ascending=[False, True]).drop_duplicates("id")
        if len(group) < 2:
            return pd.DataFrame({"a": [], "b": []})
        columns = [group[c].to_numpy() for c in ("id", "component", "asking", "staying")]
        return pd.DataFrame(new_links(columns[0], shingle_sets(list(group["text"])), *columns[1:], percent), columns=["a", "b"])

    return members.select("family", "part", "block", "id", "text", "component", "asking", "staying").groupBy("family", "part", "block").applyInPandas(compare, "a long, b long")


def link_across_parts(members: DataFrame, prefixes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The remaining links of families that are too large for one part.

    One member of each part's largest component is compared with those of the other parts, which
    usually joins the whole family. Members outside the family's largest component are then sent
    to the other parts that hold a prefix shingle of theirs, and compared with the members there. Of
    two such members only the one of the lower part is sent. Those sent to a part are dealt into
    blocks of about ``PART_SHINGLES``, so a task holds one part and one block however many come."""

    def with_component(links: DataFrame) -> DataFrame:
        found = connected_components(links, "a", "b").withColumnRenamed("component", "found")
        return members.drop("component").join(found, "id", "left").withColumn("component", F.coalesce("found", "id")).drop("found")

    sized = with_component(links)
    largest = sized.groupBy("family", "part", "component").count().groupBy("family", "part").agg(F.max(F.struct("count", "component")).alias("top"))
    heads = sized.join(largest.select(F.col("top.component").alias("id")), "id").withColumn("part", F.lit(-1).cast("long"))
    links = stage(links.union(compare_parts(heads, percent)), "similar-links")

    sized = with_component(links).select("family", "part", "id", "key", "n", "component")
    main = sized.groupBy("family", "component").count().groupBy("family").agg(F.max(F.struct("count", "component")).alias("top"))
    sized = sized.join(main.select("family", F.col("top.component").alias("main")), "family")
    sized = stage(sized.withColumn("apart", F.expr("component <> main")).drop("main"), "similar-members")
    other = F.when(F.col("apart"), F.col("component"))
    held = prefixes.join(sized, "key").groupBy("token", "family", "part").agg(F.min(other).alias("low"), F.max(other).alias("high"), F.bool_or(~F.col("apart")).alias("has_main"))
    asking = sized.where("apart").select("key", "id", "n", "component", F.col("part").alias("own"))
    routes = (
        prefixes.join(asking, "key")
        .join(held, "token")
        .where("part <> own and (has_main or (part > own and (low <> component or high <> component)))")
        .select("id", "n", "component", "family", "part")
        .distinct()
    )
    routes = stage(routes, "similar-routes")
    blocks = routes.groupBy("family", "part").agg(F.ceil(F.sum("n") / PART_SHINGLES).alias("blocks"))
    texts = members.select("id", "text")
    sent = routes.join(blocks, ["family", "part"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    sent = sent.select("family", "part", "block", "id", "component", F.lit(True).alias("asking"), F.lit(False).alias("staying"))
    there = sized.join(blocks, ["family", "part"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    there = there.select("family", "part", "block", "id", "component", F.lit(False).alias("asking"), F.lit(True).alias("staying"))
    return links.union(compare_parts(sent.unionByName(there).join(texts, "id"), percent))


def possible_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't in ``wanted``; none that is in it goes.

    The wanted ids set bits in a bitmap of fixed size, so a join that follows moves few texts in
    vain. With very many wanted ids the bitmap fills up and lets every row pass."""
    word = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id) div {FILTER_WORDS}, 64) as int))")
    bitmap = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.join(F.broadcast(bitmap), (word == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0), "left_semi")


def similar_documents(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) of every document."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = stage(describe_sets(rows), "shingle-sets")
    classes = stage(described.where("n > 0").groupBy("n", "low", "key", "key2").agg(F.min("id").alias("id")), "shingle-classes")
    shown = classes.agg(F.sum("low")).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixes = stage(shared_prefixes(rows, classes, percent, max(partitions, shown // 1_000_000)), "shared-prefixes")

    hubs = prefixes.groupBy("token").agg(F.min("grouped").alias("hub"), F.max("grouped").alias("other"), F.count("*").alias("n")).where("n > 1")
    near = prefixes.join(hubs, "token").select("grouped", "hub").distinct()
    families = connected_components(near, "grouped", "hub").select(F.col("id").alias("grouped"), F.col("component").alias("family"))
    members = prefixes.select("key", "grouped").distinct().join(families, "grouped").join(classes.select("key", "id", "n"), "key")
    members = stage(members.select("id", "key", "family", "n"), "family-members")
    sizes = members.groupBy("family").agg(F.count("*").alias("members"), F.ceil(F.sum("n") / PART_SHINGLES).alias("parts")).where("members > 1")
    placed = members.join(sizes, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    everywhere = [F.lit(0).cast("long").alias("block"), F.lit(True).alias("asking"), F.lit(True).alias("staying")]
    texts = stage(
        possible_rows(rows, members).join(placed.select("id", "key", "family", "n", "part", "parts"), "id").select("*", F.col("id").alias("component"), *everywhere),
        "family-texts",
    )
    links = stage(compare_parts(texts, percent), "similar-links")
    large = texts.where("parts > 1")
    if large.limit(1).count():
        links = stage(link_across_parts(large, prefixes, links, percent), "similar-links")

    found = connected_components(links, "a", "b")
    same = classes.join(found, "id", "left").select("n", "key", "key2", F.coalesce("component", "id").alias("component"))
    result = described.join(same, ["n", "key", "key2"], "left")
    return result.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
