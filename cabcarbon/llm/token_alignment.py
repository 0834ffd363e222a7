"""Aligns the tokens that two tokenizers make of the same texts.

Where tokens of both end at the same byte, the text falls into groups. To find
these places, every end in the shorter list is sought in the longer one: in
doubling steps from where an earlier search ended, then by halves. The ranks
found also tell which tokens overlap. What two tokens have to do with each
other is counted over all texts, by distinct groups, of which there are few.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabcarbon.llm.storage import stored

#: How byte-level vocabularies cut a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of the texts that are aligned and answered together, unless one alone has more.
CHUNK = 2_000_000
#: Turns texts into token ids; and the bytes of each token.
Tokenizer = tuple[Callable[[list[str]], list[np.ndarray]], list[bytes]]


def byte_level(path: str) -> Tokenizer:
    """The byte-level tokenizer of a JSON file, for texts with a space before them.

    Ids must follow the order of the merges, as they do in files of this kind.
    """
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocabulary = model["vocab"]
    merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
    if any(vocabulary[m] != 256 + i for i, m in enumerate(merged)):
        raise ValueError(f"ids in {path} don't follow its merges")
    # Printable characters stand for their own byte, those from U+0100 on for the other bytes in turn.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if i < 256 + len(model["merges"])}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_to_numpy(" " + t) for t in texts], sorted(ranks, key=ranks.get)


def sentence_pieces(path: str) -> Tokenizer:
    """The piece tokenizer of a model file, which puts a space before texts itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return lambda texts: [np.array(ids, np.uint32) for ids in model.encode(texts, num_threads=1)], [piece(i) for i in range(model.get_piece_size())]


def ranks_in(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """For every value of ``shorter`` how many of ``longer`` lie below it. Both
    ascend and end with the same value.

    Every second value is sought first, of these again every second one first,
    and so on; so each search starts at its left neighbour's result.
    """
    found = np.zeros(len(shorter) + 1, np.int64)
    step = 1 << len(shorter).bit_length()
    while step:
        at = np.arange(step, len(found), 2 * step)
        value, low = shorter[at - 1], found[at - step]
        high, reach = low.copy(), 1
        open_ = np.flatnonzero(longer[high] < value)
        while len(open_):
            low[open_] = high[open_] + 1
            high[open_] = np.minimum(high[open_] + reach, len(longer) - 1)
            open_ = open_[longer[high[open_]] < value[open_]]
            reach *= 2
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) >> 1
            below = longer[middle] < value[open_]
            low[open_[below]] = middle[below] + 1
            high[open_[~below]] = middle[~below]
            open_ = open_[low[open_] < high[open_]]
        found[at] = low
        step >>= 1
    return found[1:]


def _group_keys(ids: np.ndarray, starts: np.ndarray, salt: int) -> np.ndarray:
    """A hash of the tokens of each group, which begin at ``starts``."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    x = (ids + (place << 20) + (salt << 60)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.add.reduceat(x ^ (x >> np.uint64(32)), starts)


def align(texts: list[str | None], a: Tokenizer, b: Tokenizer) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Aligned texts and their distinct groups.

    A text: n_a, n_b, n_links and places, the numbers of its groups. A group:
    place, name (ids as ``a1,a2|b1``), times and links (ids of a and b in one
    number). Texts that a tokenizer doesn't give back byte by byte have no tokens.
    """
    ids = [encode([t or "" for t in texts]) for encode, _ in (a, b)]
    for i, t in enumerate(texts):
        if not t or any(b"".join(map(table.__getitem__, own[i].tolist())) != b" " + t.encode("utf-8", "replace") for own, (_, table) in zip(ids, (a, b))):
            ids[0][i] = ids[1][i] = np.empty(0, np.uint32)
    counts = [np.array([len(x) for x in own]) for own in ids]
    flat = [np.concatenate(own).astype(np.int64) for own in ids]
    out = pd.DataFrame({"n_a": counts[0], "n_b": counts[1], "n_links": 0, "places": [np.empty(0, np.int32)] * len(texts)})
    if not len(flat[0]):
        return out, pd.DataFrame({"place": [], "name": [], "times": [], "links": []}, dtype=object)

    ends = [np.cumsum(np.array([len(x) for x in table])[own]) for own, (_, table) in zip(flat, (a, b))]
    few, many = (0, 1) if len(flat[0]) <= len(flat[1]) else (1, 0)
    rank = ranks_in(ends[many], ends[few])
    shared = ends[many][rank] == ends[few]
    # A token overlaps those from the one in which it starts to the one in which it ends.
    first = np.append(0, (rank + shared)[:-1])
    overlaps = rank - first + 1
    last = [None, None]
    last[few], last[many] = np.flatnonzero(shared), rank[shared]
    starts = [np.append(0, x[:-1] + 1) for x in last]
    keys = _group_keys(flat[0], starts[0], 0) + _group_keys(flat[1], starts[1], 1)
    _, where, place, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)

    of_doc = np.searchsorted(last[0], np.cumsum(counts[0]))
    out["places"] = [place[i:j].astype(np.int32) for i, j in zip(np.append(0, of_doc[:-1]), of_doc)]
    total = np.append(0, np.cumsum(overlaps))[np.append(0, np.cumsum(counts[few]))]
    out["n_links"] = np.diff(total)

    names, links = [], []
    for g in where.tolist():
        own = [flat[k][starts[k][g]:last[k][g] + 1].tolist() for k in (0, 1)]
        names.append("|".join(",".join(map(str, x)) for x in own))
        at = starts[many][g]
        pairs = [(x, own[many][k - at]) for x, i in zip(own[few], range(starts[few][g], last[few][g] + 1)) for k in range(first[i], rank[i] + 1)]
        links.append([x << 32 | y if few == 0 else y << 32 | x for x, y in pairs])
    return out, pd.DataFrame({"place": np.arange(len(where)), "name": names, "times": times, "links": links})


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        yield from (rows for _, rows in b.groupby(b["text"].str.len().fillna(0).cumsum() // CHUNK))


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Aligns the tokens of a byte-level (``a``) and a piece tokenizer (``b``).

    ``docs`` has doc_id and text; both tokenizers get the text with a space
    before it. Returns one row per input row: doc_id, n_a, n_b (tokens),
    n_groups, n_links (pairs of overlapping tokens), n_best (links whose pair of
    ids is linked as often in all texts as any with this id of b), count_sum
    (how often the pairs of all links are linked in all texts) and groups
    (``a1,a2|b1;a3|b2``). Null and empty texts, and those that a tokenizer
    changes, have no tokens, no groups and zeros. The files at both paths must
    be in place on every machine.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = byte_level(a_path), sentence_pieces(b_path)
        for n, rows in enumerate(_chunks(batches)):
            texts, groups = align(rows["text"].tolist(), a, b)
            part = TaskContext.get().partitionId() << 32 | n
            yield texts.assign(part=part, doc_id=rows["doc_id"].to_numpy(), place=None, name=None, times=None, links=None)
            yield groups.assign(part=part, doc_id=None, n_a=None, n_b=None, n_links=None, places=None)

    def answer(texts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("place")
        names, best, total = groups["name"].to_numpy(), groups["best"].to_numpy(np.int64), groups["total"].to_numpy(np.int64)
        return texts[["doc_id", "n_a", "n_b", "n_links"]].assign(
            n_groups=texts["places"].map(len), n_best=[best[p].sum() for p in texts["places"]],
            count_sum=[total[p].sum() for p in texts["places"]], groups=[";".join(names[p]) for p in texts["places"]])

    schema = "part long, doc_id long, n_a long, n_b long, n_links long, places array<int>, place int, name string, times long, links array<long>"
    rows = stored(docs.select("doc_id", "text").mapInPandas(read, schema), "alignments")
    groups = rows.where("name IS NOT NULL")
    kinds = stored(groups.groupBy("name").agg(F.sum("times").alias("times"), F.first("links").alias("links")), "token-groups")
    linked = kinds.select("name", "times", F.explode("links").alias("pair"))
    pairs = linked.groupBy("pair").agg(F.sum("times").alias("count"))
    # A token of b has no more partners than the other vocabulary has tokens.
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    pairs = pairs.withColumn("best", (F.col("count") == most).cast("long"))
    scores = linked.join(pairs, "pair").groupBy("name").agg(F.sum("best").alias("best"), F.sum("count").alias("total"))
    answers = groups.select(F.col("part").alias("in_part"), "place", "name").join(scores, "name")
    texts = rows.where("name IS NULL").select("part", "doc_id", "n_a", "n_b", "n_links", "places")
    return texts.groupBy("part").cogroup(answers.groupBy("in_part")).applyInPandas(
        answer, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers meet in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
